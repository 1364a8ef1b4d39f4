"""How often Spark shuffles for a result."""

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def large_tables(spark: SparkSession):
    """Plans as for tables that are too large to broadcast."""
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def shuffles(df: DataFrame) -> int:
    """Shuffles by key in the plan; one that is read twice counts once."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange hashpartitioning" in line and "ReusedExchange" not in line for line in plan.splitlines())
