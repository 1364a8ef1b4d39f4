"""A small city written out by hand, with results worked out on paper.

Seven centerline records (one repeated id, one without id, a bridge) and ten crash
reports cover the tricky rules: severity counted once per factor, crashes without a usable
factor, factor-rank ties, null attributes, a crash on a bridge, a missing coordinate,
(0, 0), and a crash exactly on a shared endpoint.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

POINT = pa.struct([("x", pa.float64()), ("y", pa.float64())])
LINE = pa.list_(pa.list_(POINT))


def _line(*coords):
    return [[{"x": x, "y": y} for x, y in coords]]


# physicalid, rw_type, full_stree, posted_spe, bike_lane, trafdir, geom
SEGMENTS = [
    (1, 1, "A ST", 25, 1, "FT", _line((-74.00, 40.70), (-73.99, 40.70))),
    (1, 1, "A ST", 25, 1, "FT", _line((-74.00, 40.70), (-73.99, 40.70))),
    (2, 1, "A ST", 25, None, "TW", _line((-73.99, 40.70), (-73.98, 40.70))),
    (3, 2, "B HWY", 50, None, "TF", _line((-73.99, 40.70), (-73.99, 40.71))),
    (4, 3, "C BR", 30, None, "TW", _line((-74.00, 40.70), (-74.00, 40.71))),
    (5, 10, "D ALY", None, 2, "NV", _line((-73.98, 40.70), (-73.98, 40.71))),
    (None, 1, "E ST", 25, None, "TW", _line((-74.00, 40.71), (-73.99, 40.71))),
]

# id, lon, lat, injured, killed, factors
CRASHES = [
    (101, -73.995, 40.7002, 2, 1, ["Speed", "Alcohol", "Speed"]),
    (102, -73.996, 40.6997, 0, 0, ["Glare", "Phone", "Speed"]),
    (103, -73.994, 40.7001, 3, 0, ["Unspecified"]),
    (104, -73.9903, 40.705, 1, 0, ["Speed"]),
    (105, -73.985, 40.7004, 0, 0, ["Glare"]),
    (106, -74.0, 40.705, 1, 0, ["Speed"]),
    (107, -73.995, None, 1, 0, ["Speed"]),
    (108, 0.0, 0.0, 0, 0, ["Alcohol"]),
    (109, -73.98, 40.70, None, 0, []),
    (110, -73.9802, 40.705, 1, 0, ["Phone"]),
]


def write_city(folder: str) -> str:
    """Write the four tables as Parquet files in ``folder`` and return it."""
    os.makedirs(folder, exist_ok=True)
    seg = pa.table({
        "record_no": pa.array(range(1, len(SEGMENTS) + 1), pa.int64()),
        "physicalid": pa.array([s[0] for s in SEGMENTS], pa.int64()),
        "geom": pa.array([s[6] for s in SEGMENTS], LINE),
        "rw_type": pa.array([s[1] for s in SEGMENTS], pa.int32()),
        "number_tra": pa.array([2] * len(SEGMENTS), pa.int32()),
        "posted_spe": pa.array([s[3] for s in SEGMENTS], pa.int32()),
        "trafdir": pa.array([s[5] for s in SEGMENTS], pa.string()),
        "full_stree": pa.array([s[2] for s in SEGMENTS], pa.string()),
        "boroughcod": pa.array([1] * len(SEGMENTS), pa.int32()),
        "bike_lane": pa.array([s[4] for s in SEGMENTS], pa.int32()),
    })
    pq.write_table(seg, os.path.join(folder, "street_segments.parquet"))
    factors = [(c[5] + [None] * 5)[:5] for c in CRASHES]
    crash = {
        "collision_id": pa.array([c[0] for c in CRASHES], pa.int64()),
        "crash_date": pa.array(["01/15/2024"] * len(CRASHES), pa.string()),
        "crash_time": pa.array(["9:35"] * len(CRASHES), pa.string()),
        "borough": pa.array(["MANHATTAN"] * len(CRASHES), pa.string()),
        "zip_code": pa.array([None] * len(CRASHES), pa.string()),
        "latitude": pa.array([c[2] for c in CRASHES], pa.float64()),
        "longitude": pa.array([c[1] for c in CRASHES], pa.float64()),
        "on_street_name": pa.array([None] * len(CRASHES), pa.string()),
        "cross_street_name": pa.array([None] * len(CRASHES), pa.string()),
        "number_of_persons_injured": pa.array([c[3] for c in CRASHES], pa.int32()),
        "number_of_persons_killed": pa.array([c[4] for c in CRASHES], pa.int32()),
    }
    for i in range(5):
        crash[f"contributing_factor_vehicle_{i + 1}"] = pa.array([f[i] for f in factors], pa.string())
    crash["vehicle_type_code_1"] = pa.array(["SEDAN"] * len(CRASHES), pa.string())
    crash["vehicle_type_code_2"] = pa.array([None] * len(CRASHES), pa.string())
    pq.write_table(pa.table(crash), os.path.join(folder, "collisions.parquet"))
    # Ratings: one repeating segment 1 exactly, one repeating segment 2 with slightly moved
    # coordinates and a lower-case name, one naming a street that is not nearby.
    pave = pa.table({
        "oft_code": pa.array(["000000000000000001", "000000000000000002", "000000000000000003"], pa.string()),
        "the_geom": pa.array(["MULTILINESTRING ((-74 40.7, -73.99 40.7))",
                              "MULTILINESTRING ((-73.9899999 40.7000001, -73.9800001 40.7))",
                              "MULTILINESTRING ((-73.985 40.7, -73.984 40.7))"], pa.string()),
        "system_rating": pa.array([7.5, 4.0, 9.0], pa.float64()),
        "non_rating_reason": pa.array([None, None, None], pa.string()),
        "borough_name": pa.array(["Manhattan", " MANHATTAN", "Manhattan"], pa.string()),
        "on_street_name": pa.array(["A ST", "a  st", "Z ST"], pa.string()),
        "road_type": pa.array(["Street", "Street", "Street"], pa.string()),
        "inspection_time": pa.array([None, None, None], pa.timestamp("us")),
    })
    pq.write_table(pave, os.path.join(folder, "pavement_ratings.parquet"))
    counts = pa.table({
        "count_id": pa.array([1], pa.int64()), "request_id": pa.array([1], pa.int64()),
        "segment_id": pa.array([1], pa.int64()),
        "count_ts": pa.array([None], pa.timestamp("us")), "direction": pa.array(["EB"], pa.string()),
        "volume": pa.array([10], pa.int32()), "boro": pa.array(["Manhattan"], pa.string()),
        "street": pa.array(["A ST"], pa.string()),
    })
    pq.write_table(counts, os.path.join(folder, "traffic_counts.parquet"))
    return folder
