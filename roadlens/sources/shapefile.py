"""A parallel reader for polyline shapefiles, as a Spark Python data source.

A shapefile is three files sharing one base name: ``.shp`` (geometry records), ``.shx``
(a fixed-width index of record offsets) and ``.dbf`` (fixed-width attribute rows in the
same order). The reader plans record ranges from the index header alone, and each task
seeks straight to its range in all three files, so no task reads the whole file.

Rows hold ``record_no`` (1-based), ``geom`` (parts, then vertices, in file order; null for
a null shape) and one column per attribute field: text for character fields, bigint for
numeric fields without decimals, double otherwise. Blank fields are null and records
flagged as deleted are skipped. Z and M values are ignored. Given a window, lines whose
bounding box misses it come as null and are not decoded. The files must be readable at
the same path from every worker (a shared file system).
"""

from __future__ import annotations

import struct
import sys

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FORMAT_NAME = "roadlens_shapefile"
RECORDS_PER_PARTITION = 50_000
_NULL_SHAPE = 0
_POLYLINE_TYPES = {3, 13, 23}


def _dbf_fields(path: str) -> tuple[int, int, int, list[tuple[str, str, int, int]]]:
    """``(record_count, header_length, record_length, [(name, type, length, decimals)])``."""
    with open(path, "rb") as f:
        head = f.read(32)
        count, header_len, record_len = struct.unpack("<IHH", head[4:12])
        fields = []
        while True:
            desc = f.read(32)
            if not desc or desc[0] == 0x0D:
                break
            name = desc[:11].split(b"\x00", 1)[0].decode("ascii")
            fields.append((name, chr(desc[11]), desc[16], desc[17]))
    return count, header_len, record_len, fields


def _field_type(kind: str, decimals: int) -> str:
    if kind in ("N", "F"):
        return "bigint" if decimals == 0 else "double"
    if kind == "L":
        return "boolean"
    return "string"


#: Width of the widest text field.
_LONGEST_TEXT = 254


def _decode_field(raw: bytes, kind: str, decimals: int):
    if kind == "C":
        text = raw.rstrip(b"\x00") if raw.endswith(b"\x00") else raw.rstrip(b" ")
        if len(raw) == _LONGEST_TEXT and len(text) == len(raw) - 1:
            text = raw  # a text that was cut at a space fills the field
        if not text.strip(b" "):
            return None
        return text.decode("utf-8", errors="ignore")
    value = raw.strip(b" \x00").decode("ascii", errors="ignore")
    if not value or value.startswith("*"):
        return None
    if kind in ("N", "F"):
        if decimals:
            return float(value)
        return int(value) if value.lstrip("+-").isdigit() else int(float(value))
    if kind == "L":
        return value.upper() in ("T", "Y")
    return value


def _parse_polyline(content: bytes):
    shape_type = struct.unpack("<i", content[:4])[0]
    if shape_type == _NULL_SHAPE:
        return None
    if shape_type not in _POLYLINE_TYPES:
        raise ValueError(f"unsupported shape type {shape_type}")
    num_parts, num_points = struct.unpack("<ii", content[36:44])
    starts = list(struct.unpack(f"<{num_parts}i", content[44:44 + 4 * num_parts]))
    base = 44 + 4 * num_parts
    coords = struct.unpack(f"<{2 * num_points}d", content[base:base + 16 * num_points])
    bounds = starts + [num_points]
    return [[(coords[2 * i], coords[2 * i + 1]) for i in range(bounds[p], bounds[p + 1])]
            for p in range(num_parts)]


def _meets(head: bytes, window: tuple[float, float, float, float] | None) -> bool:
    """Whether the bounding box at the start of a shape record touches a window ``(x0, y0, x1, y1)``."""
    if window is None or len(head) < 36:
        return True
    x0, y0, x1, y1 = struct.unpack("<4d", head[4:36])
    return x0 <= window[2] and x1 >= window[0] and y0 <= window[3] and y1 >= window[1]


class RecordRange(InputPartition):
    def __init__(self, start: int, stop: int):
        super().__init__((start, stop))
        self.start = start
        self.stop = stop


class ShapefileReader(DataSourceReader):
    def __init__(self, base: str, per_partition: int, window: tuple[float, float, float, float] | None = None):
        self.base = base
        self.window = window
        self.per_partition = per_partition

    def partitions(self):
        with open(self.base + ".shx", "rb") as f:
            words = struct.unpack(">i", f.read(28)[24:28])[0]
        records = (words * 2 - 100) // 8
        return [RecordRange(s, min(s + self.per_partition, records))
                for s in range(0, records, self.per_partition)] or [RecordRange(0, 0)]

    def read(self, partition: RecordRange):
        _, header_len, record_len, fields = _dbf_fields(self.base + ".dbf")
        n = partition.stop - partition.start
        if n <= 0:
            return
        with open(self.base + ".shx", "rb") as shx, open(self.base + ".shp", "rb") as shp, \
                open(self.base + ".dbf", "rb") as dbf:
            shx.seek(100 + 8 * partition.start)
            index = shx.read(8 * n)
            dbf.seek(header_len + record_len * partition.start)
            rows = dbf.read(record_len * n)
            for i in range(n):
                offset_words, length_words = struct.unpack(">ii", index[8 * i:8 * i + 8])
                row = rows[record_len * i:record_len * (i + 1)]
                if not row or row[0:1] == b"*":
                    continue
                shp.seek(offset_words * 2 + 8)
                head = shp.read(min(36, length_words * 2))
                geom = _parse_polyline(head + shp.read(length_words * 2 - len(head))) if _meets(head, self.window) else None
                values, pos = [], 1
                for _, kind, length, decimals in fields:
                    values.append(_decode_field(row[pos:pos + length], kind, decimals))
                    pos += length
                yield (partition.start + i + 1, geom, *values)


class ShapefileDataSource(DataSource):
    """``spark.read.format("roadlens_shapefile").load(base)``, where ``base`` has no extension."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def _base(self) -> str:
        base = self.options.get("path")
        return base[:-4] if base.endswith(".shp") else base

    def schema(self) -> str:
        _, _, _, fields = _dbf_fields(self._base() + ".dbf")
        cols = ["record_no bigint", "geom array<array<struct<x:double,y:double>>>"]
        cols += [f"`{name}` {_field_type(kind, dec)}" for name, kind, _, dec in fields]
        return ", ".join(cols)

    def reader(self, schema):
        per = int(self.options.get("recordsPerPartition", RECORDS_PER_PARTITION))
        window = self.options.get("window")
        return ShapefileReader(self._base(), per, tuple(map(float, window.split(","))) if window else None)


def read_shapefile(spark, base: str, records_per_partition: int = RECORDS_PER_PARTITION,
                   window: tuple[float, float, float, float] | None = None):
    """Read a shapefile by base path (``.shp``, ``.shx``, ``.dbf`` beside each other).

    With ``window`` (x0, y0, x1, y1), only lines whose bounding box touches it are decoded;
    the records of the others are kept, with a null geometry.

    The reader's code is shipped to the Python workers with the data source itself, so
    the workers need only PySpark, not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(ShapefileDataSource)
    reader = spark.read.format(FORMAT_NAME).option("recordsPerPartition", records_per_partition)
    return (reader.option("window", ",".join(map(repr, window))) if window else reader).load(base)


# Column types of the street centerline table.
SEGMENT_TYPES = [
    ("record_no", "bigint"), ("physicalid", "bigint"),
    ("geom", "array<array<struct<x:double,y:double>>>"), ("rw_type", "int"), ("number_tra", "int"),
    ("posted_spe", "int"), ("trafdir", "string"), ("full_stree", "string"), ("boroughcod", "int"),
    ("bike_lane", "int"),
]


def read_street_segments_shapefile(spark, base: str, records_per_partition: int = RECORDS_PER_PARTITION,
                                   window: tuple[float, float, float, float] | None = None):
    """The street centerline from its shapefile, with the centerline table's columns and types."""
    from pyspark.sql import functions as F
    raw = read_shapefile(spark, base, records_per_partition, window)
    return raw.select(*[F.col(c).cast(t).alias(c) for c, t in SEGMENT_TYPES])
