"""Tables are dealt out by key once, not again for every step."""

import datetime as dt

from pyspark.sql import functions as F

from roadlens.plans import marts
from roadlens.plans.city import CityTables
from roadlens.plans.incremental import new_or_different, one_row_per_key
from tests.shuffles import large_tables, shuffles


def test_unchanged_rows_are_found_where_they_were_grouped(spark):
    stored = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "k long, v string")
    export = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "d"), (4, None)], "k long, v string")
    with large_tables(spark):
        found = new_or_different(one_row_per_key(export, "k"), stored, "k")
        assert shuffles(found) == 2
        assert sorted(map(tuple, found.collect())) == [(3, "d"), (4, None)]


def test_crash_fact_reads_matches_in_buckets(spark, small_dir):
    t = CityTables(spark, small_dir)
    matches = t.geocode_collisions
    with large_tables(spark):
        assert shuffles(marts.fct_crashes_enriched(t.stage_collisions, matches)) == 1


def test_factors_are_shuffled_once(spark):
    cited = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "a")], "collision_id long, contributing_factor string")
    with large_tables(spark):
        stored = marts.fct_crash_factors(cited).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), F.col("collision_id"))
        assert shuffles(stored) == 1
        assert sorted(map(tuple, stored.collect())) == [(1, "a"), (1, "b"), (2, "a")]
