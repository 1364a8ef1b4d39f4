"""Code tables of the street centerline and the column expressions that decode them.

The labels below are the published meaning of the centerline's coded columns; they must
stay exactly as written because downstream reports group and filter on the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Road type labels for rw_type codes 1..14, in code order.
ROADWAY_TYPES = [
    "street", "highway", "bridge", "tunnel", "boardwalk", "path_trail", "step_street",
    "driveway", "ramp", "alley", "unknown", "non_physical", "u_turn", "ferry_route",
]

# Borough labels for boroughcod codes 1..5, in code order.
BOROUGHS = ["manhattan", "bronx", "brooklyn", "queens", "staten_island"]

# Bike lane class labels for bike_lane codes 1..11, in code order.
BIKE_LANES = [
    "protected", "painted", "sharrow", "link", "protected_and_painted",
    "painted_and_sharrow", "stairs", "protected_and_sharrow", "painted_and_protected",
    "sharrow_and_protected", "sharrow_and_painted",
]

# Road types a motor vehicle can be on; only these segments receive crashes.
DRIVEABLE_TYPES = ["street", "highway", "ramp", "alley", "driveway"]

# Traffic direction codes of the centerline: one way with or against digitizing, two way.
ONE_WAY_CODES = ["FT", "TF"]
TWO_WAY_CODE = "TW"

# Placeholder cause text that means "unknown"; it is not a contributing factor.
UNSPECIFIED_FACTOR = "Unspecified"


def _code_map(labels: list[str]) -> Column:
    pairs = []
    for code, label in enumerate(labels, start=1):
        pairs += [F.lit(code), F.lit(label)]
    return F.create_map(*pairs)


def decode(code: Column, labels: list[str]) -> Column:
    """Label for a 1-based integer code; unknown codes and nulls give null."""
    return F.try_element_at(_code_map(labels), code.cast("int"))


def decode_one_way(trafdir: Column) -> Column:
    """True for the one-way codes, false for two-way, null for anything else (case matters)."""
    return (F.when(trafdir.isin(*ONE_WAY_CODES), F.lit(True))
            .when(trafdir == F.lit(TWO_WAY_CODE), F.lit(False)))


# Pavement rating tiers: lower bound (inclusive) and label, best first; ratings above 0
# and below the last bound are very_poor.
RATING_TIERS = [(9.0, "excellent"), (7.0, "good"), (5.0, "fair"), (3.0, "poor")]
LOWEST_TIER = "very_poor"


def band_rating(rating: Column) -> Column:
    """Five condition tiers from a raw 1-10 rating; zero, negative or null give null."""
    expr = None
    for bound, label in RATING_TIERS:
        expr = F.when(rating >= bound, label) if expr is None else expr.when(rating >= bound, label)
    return expr.when(rating > 0, LOWEST_TIER)


def null_if_unrated(rating: Column) -> Column:
    """A rating of exactly 0 means 'not rated' and becomes null."""
    return F.when(rating == 0.0, F.lit(None).cast("double")).otherwise(rating)
