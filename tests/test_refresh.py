"""Refreshing stored tables from a newer export, and builds that readers see as a whole."""

import tempfile

import pytest
from roadlens.plans import refresh
from roadlens.plans.staging import stage_collisions


def same_bag(a, b):
    return a.exceptAll(b.select(*a.columns)).count() == 0 == b.select(*a.columns).exceptAll(a).count()


def test_digests_tell_rows_apart(spark):
    schema = "collision_id long, a int, b int"
    rows = [(1, 5, None), (2, 1, 1), (2, 1, 1), (3, 1, 1), (4, 7, 7), (5, 2, 3), (5, 4, 5)]
    other = [(1, None, 5), (2, 2, 2), (2, 2, 2), (3, 1, 1), (3, 1, 1), (5, 4, 5), (5, 2, 3), (6, 0, 0)]
    before, now = (refresh.report_digests(spark.createDataFrame(r, schema)) for r in (rows, other))
    assert {tuple(r) for r in refresh.changed_reports(before, now).collect()} == {
        (1, False), (2, False), (3, False), (4, True), (6, False)}
