"""Runnable jobs: each takes a Spark session and the folder holding the city tables.

Every job reads the Parquet tables ``collisions``, ``street_segments``,
``pavement_ratings`` and ``traffic_counts`` from ``data_dir``, builds what it needs through
:class:`~roadlens.plans.city.CityTables`, and returns its result as a DataFrame. Jobs whose
result is a table of the warehouse store it (replacing any earlier version) and return the
stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.spatial import nearest_lines
from roadlens.plans import analytics, checks, effects, marts, models, network, pavement, reports, screening, staging, tiles, traffic
from roadlens.plans.city import CityTables
from roadlens.plans.store import TableStore, code_fingerprint
from roadlens.sources import tables
from roadlens.sources.csv import read_checked_collisions_csv
from roadlens.sources.shapefile import RECORDS_PER_PARTITION, read_street_segments_shapefile


def _ordered_corridors(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("total_severity_score").desc(), "segment_id", "factor_rank",
                      "contributing_factor")


def _ordered_rates(df: DataFrame) -> DataFrame:
    return df.orderBy("attribute_name", F.col("rate_ratio").desc(), "attribute_value",
                      "contributing_factor")


# Staging -------------------------------------------------------------------------------
def stage_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged crash reports, stored as ``stage_collisions``."""
    t = CityTables(spark, data_dir)
    return t.save("stage_collisions", t.stage_collisions)


def stage_street_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged centerline, one row per segment id, stored as ``stage_street_segments``."""
    t = CityTables(spark, data_dir)
    return t.save("stage_street_segments", t.stage_street_segments)


def stage_pavement_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged pavement inspections, stored as ``stage_pavement_ratings``."""
    t = CityTables(spark, data_dir)
    return t.save("stage_pavement_ratings", t.stage_pavement_ratings)


# Marts ---------------------------------------------------------------------------------
def geocode_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each crash id matched to its nearest driveable segment within the radius."""
    return CityTables(spark, data_dir).geocode_collisions


def crash_factors_unpivoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per staged report and cited factor, repeats kept."""
    return CityTables(spark, data_dir).crash_factors_unpivoted


def dim_street_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The driveable segment dimension."""
    return CityTables(spark, data_dir).dim_street_segments


def dim_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoints shared by two or more street names, stored as ``dim_intersections``."""
    t = CityTables(spark, data_dir)
    return t.save("dim_intersections", t.dim_intersections)


def fct_crashes_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crash fact: staged rows of matched crashes with their segment."""
    return CityTables(spark, data_dir).fct_crashes_enriched


def fct_crash_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crash-by-distinct-factor junction."""
    return CityTables(spark, data_dir).fct_crash_factors


def crash_segment_pairs_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crash position and driveable segment within the radius, with the distance."""
    return CityTables(spark, data_dir).crash_segment_pairs


# Reports -------------------------------------------------------------------------------
def dangerous_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments ranked by injury-weighted severity with their top three factors."""
    t = CityTables(spark, data_dir)
    out = reports.dangerous_corridors(t.fct_crashes_enriched, t.fct_crash_factors, t.dim_street_segments)
    return _ordered_corridors(t.save("dangerous_corridors", out))


def factor_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash rate ratios by bike lane, speed limit and road class, per factor."""
    t = CityTables(spark, data_dir)
    out = reports.factor_contributions(t.fct_crashes_enriched, t.fct_crash_factors, t.dim_street_segments)
    return _ordered_rates(t.save("factor_contributions", out))


def lane_and_direction_rate_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash rate ratios by travel lane count and one-way direction, per factor."""
    t = CityTables(spark, data_dir)
    out = reports.lane_and_direction_rate_ratios(t.fct_crashes_enriched, t.fct_crash_factors,
                                                 t.dim_street_segments)
    return _ordered_rates(out)


# Checks --------------------------------------------------------------------------------
def _checked_tables(t: CityTables, kind: str | None = None) -> dict[str, DataFrame]:
    """The stored tables that the declared checks, or those of one kind, read."""
    read = [c for c in checks.DECLARED_CHECKS if kind in (None, c.kind)]
    return t.built(*dict.fromkeys([c.model for c in read] + [c.parent for c in read if c.parent]))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure counts of all declared checks over the built tables."""
    return checks.data_quality_report(_checked_tables(CityTables(spark, data_dir)))


def check_newest_build(store: TableStore) -> DataFrame:
    """Failure counts of all declared checks over the newest complete build; stored as ``data_quality_report``.

    All tables are read at the versions of that build, so a build that replaces them
    meanwhile neither mixes into the counts nor stops the checks.
    """
    return store.save("data_quality_report", checks.data_quality_report(store.newest_build(NIGHTLY_BUILD).tables()))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of columns declared unique."""
    return checks.duplicate_key_report(_checked_tables(CityTables(spark, data_dir), "unique"))


def unaccepted_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside their column's accepted list."""
    return checks.unaccepted_values_report(_checked_tables(CityTables(spark, data_dir), "accepted_values"))


def orphan_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child keys with no parent row."""
    return checks.orphan_keys_report(_checked_tables(CityTables(spark, data_dir), "relationships"))


# Analyses ------------------------------------------------------------------------------
def borough_crash_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash, injury and death totals per borough of the matched segment."""
    t = CityTables(spark, data_dir)
    return analytics.borough_crash_summary(t.fct_crashes_enriched, t.dim_street_segments)


def factor_citation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes citing each factor, over all staged crashes and over matched ones, with their share."""
    t = CityTables(spark, data_dir)
    return analytics.factor_citation_totals(t.fct_crash_factors, t.fct_crashes_enriched)


def factor_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different factors cited together in one crash, with the crashes citing both."""
    return analytics.factor_cooccurrence(CityTables(spark, data_dir).fct_crash_factors)


def factor_severity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per factor among matched crashes: injury and fatal crash counts and mean severity."""
    t = CityTables(spark, data_dir)
    return analytics.factor_severity_profile(t.fct_crash_factors, t.fct_crashes_enriched)


def crashes_by_hour_and_road_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched crashes by hour of day and road class, with the share that injure or kill."""
    t = CityTables(spark, data_dir)
    return analytics.crashes_by_hour_and_road_class(t.fct_crashes_enriched, t.geocode_collisions)


def monthly_crash_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly matched-crash counts and casualties per segment borough."""
    t = CityTables(spark, data_dir)
    return analytics.monthly_crash_trend(t.fct_crashes_enriched, t.dim_street_segments)


def corridor_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment and year 2021-2025: crashes, severity and the change from the year before."""
    return analytics.corridor_year_over_year(CityTables(spark, data_dir).fct_crashes_enriched)


def top_corridors_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most harmful segments of each borough by severity, ties at the cut kept."""
    t = CityTables(spark, data_dir)
    return analytics.top_corridors_per_borough(t.fct_crashes_enriched, t.dim_street_segments)


def speed_limit_severity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posted speed limit: segments, matched crashes, crashes per segment, mean severity."""
    t = CityTables(spark, data_dir)
    return analytics.speed_limit_severity_profile(t.dim_street_segments, t.fct_crashes_enriched)


def segment_crash_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash and casualty totals for every driveable segment, zero-crash segments included."""
    t = CityTables(spark, data_dir)
    return analytics.segment_crash_counts(t.fct_crashes_enriched, t.dim_street_segments)


def district_crash_report(t: CityTables, centerline: str, window: tuple[float, float, float, float],
                          records_per_partition: int = RECORDS_PER_PARTITION) -> DataFrame:
    """Crashes of the driveable segments whose bounding box touches a window, read from the centerline shapefile.

    Only shapes near the window are decoded; attributes of all records are read, so that a
    repeated segment id is staged as in the whole city. Crashes count where they are matched.
    """
    streets = marts.dim_street_segments(staging.stage_street_segments(
        read_street_segments_shapefile(t.spark, centerline, records_per_partition, window))).where(F.col("geom").isNotNull())
    counts = analytics.segment_crash_counts(t.fct_crashes_enriched, t.dim_street_segments)
    return streets.select("segment_id", "full_street_name", "roadway_type").join(counts.drop("roadway_type"), "segment_id").select(
        "segment_id", "full_street_name", "roadway_type", "crash_count", "persons_injured", "persons_killed")


def factor_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly crashes citing each factor and their share of that year's crashes with a factor."""
    t = CityTables(spark, data_dir)
    return analytics.factor_trend_by_year(t.stage_collisions, t.fct_crash_factors)


def corrected_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash ids exported more than once with different values, naming the changed columns."""
    return analytics.corrected_report_audit(CityTables(spark, data_dir).raw_collisions)


def match_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-match distances in ten buckets of 0.0001 degrees, with the cumulative share."""
    t = CityTables(spark, data_dir)
    return analytics.match_distance_histogram(t.geocode_collisions, t.crash_segment_pairs)


def unmatched_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash ids lost before the fact, with the reason; stored as ``unmatched_crashes``."""
    t = CityTables(spark, data_dir)
    return t.save("unmatched_crashes", analytics.unmatched_crashes(t.raw_collisions, t.geocode_collisions))


def segment_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end point of every driveable one-part segment."""
    return analytics.segment_endpoints(CityTables(spark, data_dir).dim_street_segments)


def street_only_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corridor ranking restricted to city streets, ranks unchanged."""
    return _ordered_corridors(analytics.street_only_corridors(dangerous_corridors(spark, data_dir)))


def corridor_crashes_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casualty crashes and severity per mile of great-circle length for each ranked segment."""
    t = CityTables(spark, data_dir)
    corridors = reports.dangerous_corridors(t.fct_crashes_enriched, t.fct_crash_factors, t.dim_street_segments)
    return analytics.corridor_crashes_per_mile(corridors, t.dim_street_segments)


def combined_attribute_rate_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate ratios at the combined grain of speed limit, bike lane, road class and factor."""
    t = CityTables(spark, data_dir)
    return analytics.combined_attribute_rate_ratios(t.fct_crashes_enriched, t.fct_crash_factors,
                                                    t.dim_street_segments)


def adjusted_attribute_rate_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes by road attribute against those of segments that are alike in all other attributes."""
    t = CityTables(spark, data_dir)
    return effects.adjusted_attribute_rate_ratios(
        analytics.segment_crash_counts(t.fct_crashes_enriched, t.dim_street_segments), t.dim_street_segments)


def crash_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash totals by map tile, stored as ``crash_map_tiles`` with each zoom level in files of its own.

    ``TableStore.load_slice("crash_map_tiles", zoom)`` reads one level.
    """
    t = CityTables(spark, data_dir)
    return t.store.save_slices("crash_map_tiles", tiles.crash_map_tiles(t.geocode_collisions, t.fct_crashes_enriched), F.col("zoom"))


def approx_distinct_crashes_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct crashes per segment from HyperLogLog sketches."""
    return analytics.approx_distinct_crashes_by_segment(CityTables(spark, data_dir).fct_crashes_enriched)


def approx_severity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ranked segments' severity."""
    t = CityTables(spark, data_dir)
    corridors = reports.dangerous_corridors(t.fct_crashes_enriched, t.fct_crash_factors, t.dim_street_segments)
    return analytics.approx_severity_quantiles(corridors)


def approx_top_factors_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors cited in at least 5% of a reported borough's crashes, from sketches."""
    t = CityTables(spark, data_dir)
    return analytics.approx_top_factors_by_borough(t.raw_collisions, t.fct_crash_factors)


# Network -------------------------------------------------------------------------------
def _checkpoints(t: CityTables) -> str:
    return f"{t.store.root}/_checkpoints"


def road_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected pieces of the driveable network through shared endpoints."""
    t = CityTables(spark, data_dir)
    return network.road_network_components(t.dim_street_segments, _checkpoints(t))


def street_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of touching same-named segments, with their crashes and severity."""
    t = CityTables(spark, data_dir)
    return network.street_corridors(t.dim_street_segments, t.fct_crashes_enriched, _checkpoints(t)).drop("length_miles")


def secondary_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes within two hours and a mile after another on the same corridor."""
    t = CityTables(spark, data_dir)
    return network.secondary_crashes(t.fct_crashes_enriched, network.corridor_members(t.dim_street_segments, _checkpoints(t)))


def high_injury_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole corridors by severity per mile, with running shares of harm and street length."""
    t = CityTables(spark, data_dir)
    return screening.high_injury_network(
        network.street_corridors(t.dim_street_segments, t.fct_crashes_enriched, _checkpoints(t)))


def screen_segments_for_excess_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments with more crashes than their road class explains, corrected for chance."""
    return screening.screen_segments_for_excess_crashes(segment_crash_counts(spark, data_dir))


def locate_reports_by_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash reports without coordinates, placed at the intersection that their street names describe."""
    t = CityTables(spark, data_dir)
    return screening.locate_reports_by_street_names(
        t.raw_collisions, analytics.unmatched_crashes(t.raw_collisions, t.geocode_collisions), t.dim_intersections,
        t.dim_street_segments)


def corridor_exposure_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corridor ranking of segments with traffic counts, by crashes per million vehicles."""
    t = CityTables(spark, data_dir)
    corridors = reports.dangerous_corridors(t.fct_crashes_enriched, t.fct_crash_factors, t.dim_street_segments)
    volumes = traffic.segment_traffic_volume(_clean_counts(t))
    return screening.corridor_exposure_ranking(
        corridors, traffic.exposure_crash_rates(volumes, t.dim_street_segments, t.fct_crashes_enriched))


def hops_to_nearest_highway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest segment-to-segment steps from each driveable segment to a highway or ramp."""
    t = CityTables(spark, data_dir)
    return network.hops_to_nearest_highway(t.dim_street_segments, _checkpoints(t))


def crash_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-linkage clusters of crash points within 0.0002 degrees holding ten or more crashes."""
    t = CityTables(spark, data_dir)
    return network.crash_hotspot_clusters(t.fct_crashes_enriched, _checkpoints(t))


def dangerous_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intersections ranked by the severity of matched crashes within the match radius."""
    t = CityTables(spark, data_dir)
    return network.dangerous_intersections(t.dim_intersections, t.fct_crashes_enriched)


# Pavement ------------------------------------------------------------------------------
FIRST_YEAR = 1970


def _pavement_links(t: CityTables) -> DataFrame:
    return t.shared("link_pavement_to_segments",
                    lambda: pavement.link_pavement_to_segments(t.stage_pavement_ratings, t.stage_street_segments),
                    tables.PAVEMENT_RATINGS, tables.STREET_SEGMENTS)


def link_pavement_to_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings linked to segments with identical geometry; stored as ``link_pavement_to_segments``."""
    return _pavement_links(CityTables(spark, data_dir))


def name_based_pavement_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links for ratings no segment repeats exactly, by street name, borough and nearness."""
    t = CityTables(spark, data_dir)
    return pavement.name_based_pavement_link(t.stage_pavement_ratings, t.stage_street_segments, t.radius)


def pavement_condition_crash_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per segment for each pavement tier of the segment's latest rating."""
    t = CityTables(spark, data_dir)
    return pavement.pavement_condition_crash_rates(_pavement_links(t), t.dim_street_segments,
                                                   t.fct_crashes_enriched)


def crash_pavement_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matched crash with the latest rating its segment had on or before the crash day."""
    t = CityTables(spark, data_dir)
    return pavement.crash_pavement_asof(t.fct_crashes_enriched, _pavement_links(t))


def rating_before_after_crash_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in pavement rating of segments inside each year's crash hot spots and outside them.

    Years are clustered apart but in one run; a segment is inside if it is the nearest one,
    or one of several, to a point of a hot spot.
    """
    t = CityTables(spark, data_dir)
    spots = network.hotspot_points(t.fct_crashes_enriched, F.year("crash_date") - FIRST_YEAR, _checkpoints(t))
    inside = nearest_lines(spots, t.segment_index, "segment_id", x="x", y="y").select((F.col("period") + FIRST_YEAR).alias("year"), "segment_id")
    return pavement.rating_before_after_hotspots(_pavement_links(t), t.dim_street_segments, inside)


def resurfacing_crash_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes after resurfacing against the trend on other streets of the same class."""
    t = CityTables(spark, data_dir)
    return effects.resurfacing_crash_effect(_pavement_links(t), t.dim_street_segments, t.fct_crashes_enriched)


def segment_rating_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of driveable segments with a timed linked rating, per borough and road class."""
    t = CityTables(spark, data_dir)
    return pavement.segment_rating_coverage(_pavement_links(t), t.dim_street_segments)


def latest_pavement_rating_per_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rated block's latest inspection and its number of distinct inspections."""
    return pavement.latest_pavement_rating_per_block(CityTables(spark, data_dir).stage_pavement_ratings)


def pavement_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change in rating between consecutive inspections of each block."""
    return pavement.pavement_rating_changes(CityTables(spark, data_dir).stage_pavement_ratings)


def pavement_tier_summary_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections and mean rating per normalized borough and rating tier."""
    return pavement.pavement_tier_summary_by_borough(CityTables(spark, data_dir).stage_pavement_ratings)


# Traffic -------------------------------------------------------------------------------
def _clean_counts(t: CityTables) -> DataFrame:
    return t.shared("dedupe_traffic_counts", lambda: traffic.dedupe_traffic_counts(t.raw_traffic_counts), tables.TRAFFIC_COUNTS)


def dedupe_traffic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic counts without studies loaded twice; stored as ``dedupe_traffic_counts``."""
    return _clean_counts(CityTables(spark, data_dir))


def segment_traffic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily traffic volume per counted segment, from valid 15-minute bins."""
    return traffic.segment_traffic_volume(_clean_counts(CityTables(spark, data_dir)))


def exposure_crash_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per million vehicles on counted driveable segments over the data span."""
    t = CityTables(spark, data_dir)
    volumes = traffic.segment_traffic_volume(_clean_counts(t))
    return traffic.exposure_crash_rates(volumes, t.dim_street_segments, t.fct_crashes_enriched)


def traffic_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 15-minute volume per road class and hour of day."""
    t = CityTables(spark, data_dir)
    return traffic.traffic_hourly_profile(_clean_counts(t), t.dim_street_segments)


def approx_traffic_volume_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 85th and 95th percentile of 15-minute volume per segment."""
    return traffic.approx_traffic_volume_percentiles(_clean_counts(CityTables(spark, data_dir)))


# Models --------------------------------------------------------------------------------
def injury_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that a 2025 matched crash injures or kills, learned from earlier crashes."""
    t = CityTables(spark, data_dir)
    return models.injury_risk_model(t.fct_crashes_enriched, t.fct_crash_factors, t.dim_street_segments)


def segment_crash_frequency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of each driveable segment's 2025 crash count from 2021-2024."""
    t = CityTables(spark, data_dir)
    return models.segment_crash_frequency_model(t.dim_street_segments, t.fct_crashes_enriched)


# Whole build ---------------------------------------------------------------------------
NIGHTLY_BUILD = "nightly"
BUILD_ORDER = [
    "stage_collisions", "stage_street_segments", "stage_pavement_ratings", "geocode_collisions",
    "crash_factors_unpivoted", "dim_street_segments", "dim_intersections", "fct_crashes_enriched",
    "fct_crash_factors", "dangerous_corridors", "factor_contributions",
]


def build_all_models(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build and store all eleven tables in dependency order; return their stored row counts.

    The spatial match is computed once and every consumer reads the stored match. Each
    table is replaced as a whole, and one manifest then makes all of them the newest build.
    A rerun or a restart after a stop ends with the same tables and never appends.
    """
    t = CityTables(spark, data_dir, store)
    t.built(*BUILD_ORDER)
    counts = [table.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, table in t.store.publish(NIGHTLY_BUILD, BUILD_ORDER).tables().items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Incremental ---------------------------------------------------------------------------
def merge_collisions_snapshot(t: CityTables, snapshot_raw: DataFrame,
                              table: str = "stage_collisions") -> DataFrame:
    """Merge a newer crash export into the stored staged crash table by collision id."""
    from roadlens.plans import incremental
    return incremental.upsert_by_key(t.store, table, staging.stage_collisions(snapshot_raw), "collision_id")


def geocode_new_crashes(t: CityTables, fact_table: str = "fct_crashes_enriched") -> DataFrame:
    """Append to the stored crash fact the matched rows of crash ids it does not hold yet."""
    from roadlens.plans import incremental
    return incremental.append_new_crashes(t.store, fact_table, t.stage_collisions, t.segment_index)


def refresh_ranking_from_export(t: CityTables, export: DataFrame) -> DataFrame:
    """Bring the stored crash fact and corridor ranking up to date with a newer crash export."""
    from roadlens.plans import refresh
    return refresh.refresh_ranking(t.store, staging.stage_collisions(export), t.segment_index, t.dim_street_segments)


def load_crash_export(store: TableStore, path: str) -> DataFrame:
    """Load a crash export from CSV files; stored as ``collisions``, malformed records as ``collisions_quarantine``."""
    fits, malformed = read_checked_collisions_csv(store.spark, path)
    store.save("collisions_quarantine", malformed)
    return store.save("collisions", fits)


# Streams -------------------------------------------------------------------------------
def _stream_dir(t: CityTables, name: str) -> str:
    """Output and checkpoint folder of a stream job. A restart of the same code resumes from
    its checkpoint; changed code gets a folder of its own, since a checkpoint only fits the
    query that wrote it."""
    return f"{t.store.root}/streams/{name}-{code_fingerprint()}"


def stream_geocode_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode crash reports as they arrive; matches append to the fact, the rest to quarantine."""
    from roadlens.sources.tables import table_path
    from roadlens.streaming import jobs as streams
    t = CityTables(spark, data_dir)
    base = _stream_dir(t, "stream_geocode_collisions")
    return streams.stream_geocode_collisions(spark, table_path(data_dir, "collisions"), t.segment_index,
                                             f"{base}/fact", f"{base}/quarantine", f"{base}/_checkpoint")


def stream_corridor_severity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running casualty totals per segment over the geocoded report stream."""
    from roadlens.streaming import jobs as streams
    stream_geocode_collisions(spark, data_dir)
    t = CityTables(spark, data_dir)
    fact = f"{_stream_dir(t, 'stream_geocode_collisions')}/fact"
    base = _stream_dir(t, "stream_corridor_severity_totals")
    return streams.stream_corridor_severity_totals(spark, fact, TableStore(spark, f"{base}/tables"),
                                                   f"{base}/_checkpoint")


def stream_daily_crash_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily report counts per reported borough from the report stream, late reports included."""
    from roadlens.sources.tables import table_path
    from roadlens.streaming import jobs as streams
    t = CityTables(spark, data_dir)
    base = _stream_dir(t, "stream_daily_crash_counts")
    return streams.stream_daily_crash_counts(spark, table_path(data_dir, "collisions"),
                                             TableStore(spark, f"{base}/tables"), f"{base}/_checkpoint")


def stream_dedupe_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each collision id delivered once from the report stream."""
    from roadlens.sources.tables import table_path
    from roadlens.streaming import jobs as streams
    t = CityTables(spark, data_dir)
    base = _stream_dir(t, "stream_dedupe_collisions")
    return streams.stream_dedupe_collisions(spark, table_path(data_dir, "collisions"), f"{base}/out",
                                            f"{base}/_checkpoint")


def stream_traffic_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly volume per segment and direction from the count stream."""
    from roadlens.sources.tables import table_path
    from roadlens.streaming import jobs as streams
    t = CityTables(spark, data_dir)
    base = _stream_dir(t, "stream_traffic_volume_hourly")
    return streams.stream_traffic_volume_hourly(spark, table_path(data_dir, "traffic_counts"),
                                                TableStore(spark, f"{base}/tables"), f"{base}/_checkpoint")
