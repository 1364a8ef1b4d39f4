"""Each kind of declared check reports a deliberately bad row, and passes without it."""

from roadlens.operators.quality import Check, duplicate_values, failure_counts, orphan_keys, unaccepted_values
from tests.shuffles import large_tables


def test_checks_fail_on_bad_rows(spark):
    child = spark.createDataFrame([(1, "street"), (1, "street"), (2, "bogus"), (None, None), (9, "alley")],
                                  "k long, kind string")
    parent = spark.createDataFrame([(1,), (2,)], "k long")
    checks = [Check("t", "k", "not_null"), Check("t", "kind", "not_null"), Check("t", "k", "unique"),
              Check("t", "kind", "accepted_values", ("street", "alley")),
              Check("t", "k", "relationships", parent="p")]
    got = {(r["column_name"], r["check"]): r["failures"]
           for r in failure_counts(child, "t", checks, {"p": parent}).collect()}
    assert got == {("k", "not_null"): 1, ("kind", "not_null"): 1, ("k", "unique"): 1,
                   ("kind", "accepted_values"): 1, ("k", "relationships"): 1}
    assert [tuple(r) for r in duplicate_values(child, "k").collect()] == [(1, 2)]
    assert [tuple(r) for r in unaccepted_values(child, "kind", ("street", "alley")).collect()] == [("bogus", 1)]
    assert [tuple(r) for r in orphan_keys(child, "k", parent).collect()] == [(9, 1)]


def test_checks_pass_on_clean_rows(spark):
    clean = spark.createDataFrame([(1, "street"), (2, "alley")], "k long, kind string")
    checks = [Check("t", "k", "not_null"), Check("t", "k", "unique"),
              Check("t", "kind", "accepted_values", ("street", "alley")),
              Check("t", "k", "relationships", parent="p")]
    rows = failure_counts(clean, "t", checks, {"p": clean}).collect()
    assert len(rows) == 4 and all(r["failures"] == 0 for r in rows)


def test_child_rows_are_counted_before_they_meet_parents(spark):
    child = spark.createDataFrame([(7,)] * 5 + [(1,), (None,)], "k long")
    with large_tables(spark):
        found = orphan_keys(child, "k", spark.createDataFrame([(1,), (1,), (2,)], "k long"))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.index("SortMergeJoin") < plan.index("HashAggregate")
        assert [tuple(r) for r in found.collect()] == [(7, 5)]
