"""Readers: CSV exports round-trip exactly; the shapefile reader reads records in ranges."""

import os
import struct
import tempfile

from pyspark.sql import functions as F

from roadlens.sources import csv as csv_sources
from roadlens.sources.shapefile import read_shapefile


def test_collisions_csv_round_trip(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/collisions.parquet")
    # Odd rows made up for the test: commas, quotes, edge spaces and long text.
    odd = spark.createDataFrame([(9, '01/02/2023', '0:00', ' QUEENS ', None, 40.7, -73.9, 'A, "B" ST',
                                  'x' * 5000, 1, 0, 'Unspecified ', 'unspecified', None, None, None, 'SEDAN', None)],
                                table.schema)
    table = table.unionByName(odd)
    folder = tempfile.mkdtemp(prefix="roadlens-csv-")
    # Columns in a different order than the table, headers as the export names them.
    shuffled = list(reversed(table.columns))
    (table.select(*[F.col(c).alias(csv_sources.collision_header(c)) for c in shuffled])
     .repartition(3).write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder))
    got = csv_sources.read_collisions_csv(spark, folder)
    assert got.columns == table.columns
    assert got.exceptAll(table).count() == 0 and table.exceptAll(got).count() == 0


def test_pavement_csv_keeps_empty_text_apart_from_null(spark):
    folder = tempfile.mkdtemp(prefix="roadlens-pave-")
    path = os.path.join(folder, "part.csv")
    with open(path, "w") as f:
        f.write("oft_code,the_geom,system_rating,non_rating_reason,borough_name,on_street_name,road_type,"
                "inspection_time\n")
        f.write('"001","MULTILINESTRING ((-73.9 40.7, -73.8 40.7))",7.5,"",,"A ""Q"" ST","Street",'
                '2024-01-02 03:04:05\n')
    row = csv_sources.read_pavement_csv(spark, folder).collect()[0]
    assert row["the_geom"] == "MULTILINESTRING ((-73.9 40.7, -73.8 40.7))"
    assert row["non_rating_reason"] == "" and row["borough_name"] is None
    assert row["on_street_name"] == 'A "Q" ST' and row["system_rating"] == 7.5
    assert str(row["inspection_time"]) == "2024-01-02 03:04:05"


def _write_tiny_shapefile(base):
    """Three records made up for the test: a two-part line, a null shape, a deleted record."""
    shapes = [[[(0.0, 0.0), (1.0, 1.0)], [(2.0, 2.0), (3.0, 3.0), (3.0, 3.0)]], None, [[(5.0, 5.0), (6.0, 6.0)]]]
    records, index, offset = [], [], 50
    for i, parts in enumerate(shapes, start=1):
        if parts is None:
            content = struct.pack("<i", 0)
        else:
            pts = [p for part in parts for p in part]
            starts = [sum(len(p) for p in parts[:k]) for k in range(len(parts))]
            content = struct.pack("<i4d2i", 3, 0, 0, 0, 0, len(parts), len(pts))
            content += struct.pack(f"<{len(parts)}i", *starts) + b"".join(struct.pack("<2d", *p) for p in pts)
        records.append(struct.pack(">2i", i, len(content) // 2) + content)
        index.append(struct.pack(">2i", offset, len(content) // 2))
        offset += 4 + len(content) // 2

    def header(words):
        return struct.pack(">7i", 9994, 0, 0, 0, 0, 0, words) + struct.pack("<2i", 1000, 3) + b"\x00" * 64
    with open(base + ".shp", "wb") as f:
        f.write(header(offset) + b"".join(records))
    with open(base + ".shx", "wb") as f:
        f.write(header(50 + 4 * len(index)) + b"".join(index))
    fields = [("physicalid", "N", 10), ("full_stree", "C", 12)]
    rows = [b" " + b"        11" + b"A ST \x00\x00\x00\x00\x00\x00\x00",
            b" " + b"          " + b"            ",
            b"*" + b"        13" + b"GONE        "]
    with open(base + ".dbf", "wb") as f:
        f.write(struct.pack("<B3BIHH20x", 3, 126, 1, 1, 3, 32 + 32 * 2 + 1, 1 + 22))
        for name, kind, width in fields:
            f.write(struct.pack("<11sc4xBB14x", name.encode(), kind.encode(), width, 0))
        f.write(b"\x0d" + b"".join(rows) + b"\x1a")


def test_shapefile_reader(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="roadlens-shp-"), "lines")
    _write_tiny_shapefile(base)
    df = read_shapefile(spark, base, records_per_partition=1)
    assert df.rdd.getNumPartitions() == 3
    rows = sorted(df.collect(), key=lambda r: r["record_no"])
    assert [r["record_no"] for r in rows] == [1, 2]
    first = rows[0]
    assert first["physicalid"] == 11 and first["full_stree"] == "A ST "
    assert [[(p["x"], p["y"]) for p in part] for part in first["geom"]] == [
        [(0.0, 0.0), (1.0, 1.0)], [(2.0, 2.0), (3.0, 3.0), (3.0, 3.0)]]
    assert rows[1]["geom"] is None and rows[1]["physicalid"] is None and rows[1]["full_stree"] is None


def test_shapes_outside_a_window_are_not_decoded(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="roadlens-shp-"), "lines")
    _write_tiny_shapefile(base)  # whatever its vertices, a record's bounding box there is the point (0, 0)
    near, far = (sorted(read_shapefile(spark, base, window=w).collect(), key=lambda r: r["record_no"])
                 for w in ((-1.0, -1.0, 0.0, 0.0), (0.5, 0.5, 9.0, 9.0)))
    assert near[0]["geom"] is not None and far[0]["geom"] is None
    assert [r["physicalid"] for r in near] == [r["physicalid"] for r in far] == [11, None]


def test_integer_text_with_decimals(spark):
    folder = tempfile.mkdtemp(prefix="roadlens-int-")
    header = ",".join(csv_sources.collision_header(c) for c, _ in csv_sources.COLLISION_COLUMNS)
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write(header + "\n")
        f.write("7.0,01/02/2023,9:00,,,40.7,-73.9,,,2.0,0,,,,,,,\n")
    row = csv_sources.read_collisions_csv(spark, folder).collect()[0]
    assert row["collision_id"] == 7 and row["number_of_persons_injured"] == 2


def test_malformed_records_are_set_aside(spark, tmp_path):
    columns = [c for c, _ in csv_sources.COLLISION_COLUMNS]
    header = ",".join(csv_sources.collision_header(c) for c in columns)

    def line(key, **fields):  # records made up for the test
        return ",".join({"collision_id": str(key), "crash_date": '"01/02/2023"', "latitude": "40.7"}.get(c, "") if c not in fields
                        else fields[c] for c in columns)

    good = [line(1, on_street_name='"A ""B"" ST\n C, D "'), line(1, on_street_name='"A ""B"" ST\n C, D "'),
            line(2, borough='""', number_of_persons_killed="2.0"), line(3, latitude="")]
    bad = {"latitude": line(4, latitude='"unknown"', number_of_persons_injured="many"), "collision_id": line("x5"),
           "number_of_persons_injured": line(6, number_of_persons_injured="99999999999"), "record": line(7) + ",one,more"}
    (tmp_path / "a.csv").write_text("\n".join([header, *good[:2], *bad.values()]) + "\n")
    (tmp_path / "b.csv").write_text("\n".join([header, *good[2:], bad["latitude"], "8,only three,fields"]) + "\n")
    fits, malformed = csv_sources.read_checked_collisions_csv(spark, str(tmp_path))
    rows = sorted(fits.collect(), key=lambda r: r["collision_id"])
    assert [r["collision_id"] for r in rows] == [1, 1, 2, 3] and fits.schema["latitude"].dataType.simpleString() == "double"
    assert rows[0]["on_street_name"] == 'A "B" ST\n C, D ' and rows[2]["borough"] == "" and rows[3]["latitude"] is None
    assert rows[2]["number_of_persons_killed"] == 2
    faults = sorted((r[csv_sources.FAULT], r["collision_id"]) for r in malformed.collect())
    assert faults == sorted([("latitude", "4"), ("latitude", "4"), ("collision_id", "x5"), ("number_of_persons_injured", "6"),
                             ("record", "7"), ("record", "8")])
    assert fits.select("collision_id").count() == 4 and malformed.select("collision_id").count() == 6
