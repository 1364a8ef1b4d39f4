"""Planar geometry as Spark column expressions.

Points are ``struct<x:double, y:double>`` with x the longitude; lines are
``array<array<point>>``: parts, then vertices. Everything here is a built-in column
expression, so it runs inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in miles, for great-circle segment lengths.
EARTH_RADIUS_MILES = 3958.8


def make_point(lon: Column, lat: Column) -> Column:
    """Point struct from longitude and latitude."""
    return F.struct(lon.cast("double").alias("x"), lat.cast("double").alias("y"))


def parse_wkt_lines(wkt: Column) -> Column:
    """Parse WKT ``MULTILINESTRING``/``LINESTRING`` text into a line.

    Each innermost parenthesised group is one part; vertices are comma separated and
    hold ``x y``. ``MULTILINESTRING EMPTY`` gives an empty list and null stays null.
    """
    parts = F.regexp_extract_all(wkt, F.lit(r"\(([^()]*)\)"), 1)
    return F.transform(
        parts,
        lambda part: F.transform(
            F.split(F.trim(part), r"\s*,\s*"),
            lambda v: F.struct(
                F.split(F.trim(v), r"\s+").getItem(0).cast("double").alias("x"),
                F.split(F.trim(v), r"\s+").getItem(1).cast("double").alias("y"),
            ),
        ),
    )


def is_single_part(geom: Column) -> Column:
    """True for a line of exactly one part holding at least one vertex."""
    return (F.size(geom) == 1) & (F.size(F.element_at(geom, 1)) >= 1)


def start_point(geom: Column) -> Column:
    """First vertex of a one-part line, else null."""
    return F.when(is_single_part(geom), F.element_at(F.element_at(geom, 1), 1))


def end_point(geom: Column) -> Column:
    """Last vertex of a one-part line, else null."""
    return F.when(is_single_part(geom), F.element_at(F.element_at(geom, 1), -1))


def part_ends(geom: Column) -> Column:
    """The first and last vertex of every non-empty part, as an array of points."""
    nonempty = F.filter(geom, lambda p: F.size(p) > 0)
    return F.flatten(F.transform(nonempty, lambda p: F.array(F.element_at(p, 1), F.element_at(p, -1))))


def part_edges(geom: Column) -> Column:
    """All edges of a line as ``array<struct<ax, ay, bx, by>>``.

    Edges join consecutive vertices of one part, never across parts. A part with a single
    vertex yields one zero-length edge so that its vertex can still be matched.
    """
    def edges_of(part: Column) -> Column:
        n = F.size(part)
        idx = F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1)))
        return F.when(n == 0, F.array()).otherwise(F.transform(idx, lambda i: F.struct(
            part[i - 1]["x"].alias("ax"), part[i - 1]["y"].alias("ay"),
            part[F.least(i, n - 1)]["x"].alias("bx"), part[F.least(i, n - 1)]["y"].alias("by"),
        )))
    return F.flatten(F.transform(geom, edges_of))


def point_edge_distance(px: Column, py: Column, ax: Column, ay: Column,
                        bx: Column, by: Column) -> Column:
    """Planar distance from point p to the closest place on edge a-b.

    The projection parameter is clamped to the edge; when it falls outside, the distance is
    taken to the endpoint itself, so a point on a shared endpoint is exactly 0 from every
    edge meeting there. A zero-length edge measures to its single point.
    """
    dx = bx - ax
    dy = by - ay
    len2 = dx * dx + dy * dy
    t = F.try_divide((px - ax) * dx + (py - ay) * dy, len2)
    to_a = F.sqrt((px - ax) * (px - ax) + (py - ay) * (py - ay))
    to_b = F.sqrt((px - bx) * (px - bx) + (py - by) * (py - by))
    qx = ax + t * dx
    qy = ay + t * dy
    to_q = F.sqrt((px - qx) * (px - qx) + (py - qy) * (py - qy))
    return (F.when(len2 == 0.0, to_a)
            .when(t <= 0.0, to_a)
            .when(t >= 1.0, to_b)
            .otherwise(to_q))


def haversine_miles(ax: Column, ay: Column, bx: Column, by: Column,
                    radius: float = EARTH_RADIUS_MILES) -> Column:
    """Great-circle distance in miles between two lon/lat points in degrees."""
    lat1, lat2 = F.radians(ay), F.radians(by)
    dlat = F.radians(by - ay)
    dlon = F.radians(bx - ax)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def line_length_miles(geom: Column) -> Column:
    """Great-circle length of a line: the sum over all parts of its edges' lengths."""
    edges = part_edges(geom)
    return F.aggregate(
        edges, F.lit(0.0),
        lambda acc, e: acc + haversine_miles(e["ax"], e["ay"], e["bx"], e["by"]),
    )


def plain_decimal_text(v: Column) -> Column:
    """A double as its shortest round-trip decimal, written without an exponent.

    Spark's own text has the shortest digits; where it has an exponent (very small or very
    large magnitudes), the decimal point is moved in the text, so no digit changes.
    """
    text = v.cast("string")
    sign = F.when(F.startswith(text, F.lit("-")), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_replace(F.regexp_extract(text, r"^-?([\d.]+)E", 1), r"\.0$", ""), r"\.", "")
    exponent = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    whole = exponent + 1  # digits before the point
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -whole), digits)
    large = F.concat(F.rpad(F.substring(digits, F.lit(1), whole), whole, F.lit("0")), F.lit("."),
                     F.when(F.length(digits) > whole, F.substring(digits, whole + 1, F.length(digits))).otherwise("0"))
    return F.when(F.instr(text, "E") > 0, F.concat(sign, F.when(exponent < 0, small).otherwise(large))).otherwise(text)


def point_key(x: Column, y: Column) -> Column:
    """Hex MD5 of ``x|y``, each double as its shortest decimal text without exponent."""
    return F.md5(F.concat_ws("|", plain_decimal_text(x), plain_decimal_text(y)))
