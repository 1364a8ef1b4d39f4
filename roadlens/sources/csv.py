"""Readers for the city's CSV exports, selecting columns by header name.

Files are read with Spark's CSV reader, one split per file block, so large exports are
read in parallel. Every field is read as text and cast once, by name, to the table's type;
column order in the file does not matter. Quoted fields follow RFC 4180 (a quote inside a
quoted field is doubled), leading and trailing spaces are kept, an unquoted empty field
is null and a quoted empty field is the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Crash export columns: table column and type; the header is the column name upper-cased
# with underscores as spaces, except COLLISION_ID.
COLLISION_COLUMNS = [
    ("collision_id", "bigint"), ("crash_date", "string"), ("crash_time", "string"),
    ("borough", "string"), ("zip_code", "string"), ("latitude", "double"), ("longitude", "double"),
    ("on_street_name", "string"), ("cross_street_name", "string"),
    ("number_of_persons_injured", "int"), ("number_of_persons_killed", "int"),
    ("contributing_factor_vehicle_1", "string"), ("contributing_factor_vehicle_2", "string"),
    ("contributing_factor_vehicle_3", "string"), ("contributing_factor_vehicle_4", "string"),
    ("contributing_factor_vehicle_5", "string"), ("vehicle_type_code_1", "string"),
    ("vehicle_type_code_2", "string"),
]

# Pavement export columns, with headers equal to the column names.
PAVEMENT_COLUMNS = [
    ("oft_code", "string"), ("the_geom", "string"), ("system_rating", "double"),
    ("non_rating_reason", "string"), ("borough_name", "string"), ("on_street_name", "string"),
    ("road_type", "string"), ("inspection_time", "timestamp_ntz"),
]
PAVEMENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Marker for an unquoted empty field. The CSV parser gives it for ",," while a quoted
# empty field stays the empty string, so the two can be told apart.
_UNQUOTED_EMPTY = "\u0000"


def collision_header(column: str) -> str:
    """Header of a crash export column."""
    return "COLLISION_ID" if column == "collision_id" else column.upper().replace("_", " ")


def _text_csv(spark: SparkSession) -> DataFrameReader:
    """Reads all fields as text. Quoted fields may hold line breaks, so a file is read by one task:
    large exports should come as several files in one folder."""
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("quote", '"').option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", _UNQUOTED_EMPTY).option("emptyValue", ""))


def _typed(text: Column, kind: str) -> Column:
    """Cast export text to a column type; integer fields accept decimal text such as ``2.0``
    and round it, as the export's own tools do."""
    if kind in ("int", "bigint"):
        return F.round(text.try_cast("decimal(38,6)")).cast(kind)
    return text.cast(kind)


def _tried(text: Column, kind: str) -> Column:
    """As :func:`_typed`, with null for text that doesn't fit the type."""
    if kind in ("int", "bigint"):
        return F.round(text.try_cast("decimal(38,6)")).try_cast(kind)
    return text.try_cast(kind)


#: Column that says which column of a record doesn't fit its type.
FAULT = "column_at_fault"


def read_checked_collisions_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The crash export as two tables that share out its records: those that fit the column types, and the others.

    The first has the table's column names and types. The second keeps every field as text
    and names in ``column_at_fault`` the first column whose text can't be read as its type:
    no number, or one out of range. Integer columns take decimal text as in
    :func:`read_collisions_csv`. A record with too few or too many fields is a fault of
    ``record``, and its whole text stands in that column.
    """
    fields = _text_csv(spark).csv(path).columns
    whole = StructType([StructField(name, StringType()) for name in [*fields, "record"]])
    raw = _text_csv(spark).schema(whole).option("columnNameOfCorruptRecord", "record").csv(path)
    text = raw.select(*[F.col(f"`{collision_header(c)}`").alias(c) for c, _ in COLLISION_COLUMNS], "record")
    unreadable = [F.when(F.col(c).isNotNull() & _tried(F.col(c), t).isNull(), F.lit(c)) for c, t in COLLISION_COLUMNS if t != "string"]
    fault = F.coalesce(F.when(F.col("record").isNotNull(), F.lit("record")), *unreadable)
    fits = text.where(fault.isNull()).select(*[_tried(F.col(c), t).alias(c) for c, t in COLLISION_COLUMNS])
    return fits, text.withColumn(FAULT, fault).where(F.col(FAULT).isNotNull())


def read_collisions_csv(spark: SparkSession, path: str) -> DataFrame:
    """The crash export, with the table's column names and types."""
    raw = _text_csv(spark).csv(path)
    return raw.select(*[_typed(F.col(f"`{collision_header(c)}`"), t).alias(c) for c, t in COLLISION_COLUMNS])


def read_pavement_csv(spark: SparkSession, path: str, time_format: str = PAVEMENT_TIME_FORMAT) -> DataFrame:
    """The pavement inspection export, with the table's column names and types."""
    raw = _text_csv(spark).csv(path)
    cols = []
    for c, t in PAVEMENT_COLUMNS:
        if t == "timestamp_ntz":
            cols.append(F.to_timestamp_ntz(F.col(f"`{c}`"), F.lit(time_format)).alias(c))
        else:
            cols.append(_typed(F.col(f"`{c}`"), t).alias(c))
    return raw.select(*cols)
