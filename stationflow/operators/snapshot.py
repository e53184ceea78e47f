"""Network status reports based on the latest polls."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.columns import (
    any_null,
    to_column_map,
    to_aliased_columns,
    ratio,
)
from stationflow.functions.instants import elapsed, utc
from stationflow.functions.scores import clip
from stationflow.operators.cleaning import valid_polls
from stationflow.operators.history import REPORTED_TOTAL_SQL, SLOT_COUNTS
from stationflow.operators.ranking import exact_quantiles, top_k
from stationflow.operators.rows import unpivot_variants, union_all
from stationflow.schemas import OPERATING_FLAGS

NEAR_EMPTY_SHARE, NEAR_FULL_SHARE = 0.1, 0.9
# A valid report timestamp is on or after this date and at most CLOCK_SKEW_MINUTES ahead of the poll.
MIN_REPORT_TIME = utc("2020-01-01")
CLOCK_SKEW_MINUTES = 5
NUM_SHARE_BUCKETS = 20
NUM_AVAILABILITY_BANDS = 6
UNMAPPED = "unmapped"


def get_polls_at(silver: DataFrame, fetch_times: list[datetime]) -> DataFrame:
    """Return the valid polls fetched at the given times."""
    return valid_polls(silver.filter(F.col("fetched_at").isin(fetch_times)))


def with_availability(polls: DataFrame) -> DataFrame:
    """Add ``is_active`` (all operating flags true), the available slot count, and the share of slots with a bike."""
    slots = F.expr("CAST(num_bikes_available AS BIGINT) + num_docks_available")
    return polls.withColumns(
        {
            "is_active": F.expr(f"({' AND '.join(OPERATING_FLAGS)}) IS TRUE"),
            "available_slots": slots,
            "bike_share": ratio("num_bikes_available", slots),
        }
    )


def enrich_snapshot(polls: DataFrame, listing: DataFrame) -> DataFrame:
    """Left-join a single poll to a single station ``listing`` and add availability, report age and capacity gap."""
    age = elapsed("station_reported_at", "fetched_at")
    is_valid_report = (F.col("station_reported_at") >= MIN_REPORT_TIME) & (
        age >= -CLOCK_SKEW_MINUTES
    )
    derived_columns = {
        "has_info": "info_at IS NOT NULL",
        "report_age_min": F.when(is_valid_report, age),
        "capacity_gap": f"{REPORTED_TOTAL_SQL} - capacity",
    }
    return (
        with_availability(polls)
        .join(listing, "station_id", "left")
        .withColumns(to_column_map(derived_columns))
    )


def summarize_snapshot_quality(snapshot: DataFrame) -> DataFrame:
    """Summarize missing values, stale reports and capacity gaps separately for active and inactive stations."""
    df = snapshot.withColumn(
        "service_state", F.expr("if(is_active, 'active', 'inactive')")
    )
    required_columns = (
        "station_name",
        "lat",
        "lon",
        "capacity",
        *SLOT_COUNTS,
        *OPERATING_FLAGS,
    )
    conditions = {
        "without_info": "NOT has_info",
        "missing_required": any_null(required_columns),
        "negative_inventory": F.least(*SLOT_COUNTS) < 0,
        "valid_reports": "report_age_min IS NOT NULL",
        "invalid_reports": "report_age_min IS NULL",
        "over_10_min": "report_age_min > 10",
        "over_60_min": "report_age_min > 60",
        "capacity_differs": "abs(capacity_gap) > 0",
        "capacity_differs_over_2": "abs(capacity_gap) > 2",
    }
    counts = df.groupBy("service_state").agg(
        *to_aliased_columns(stations="count(*)", max_age_min="max(report_age_min)"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in to_column_map(conditions).items()
        ],
    )
    quantiles = {"median_age_min": 0.5, "p95_age_min": 0.95}
    age_quantiles = exact_quantiles(df, ["service_state"], "report_age_min", quantiles)
    report = counts.join(age_quantiles, "service_state", "left")
    return report.select(
        "service_state", "stations", *conditions, *quantiles, "max_age_min"
    )


def _active_total_sql(count_col: str) -> str:
    return f"coalesce(sum({count_col}) FILTER (WHERE is_active), 0)"


def summarize_network(polls: DataFrame) -> DataFrame:
    """Aggregate availability across active stations for each poll."""
    bikes = _active_total_sql("num_bikes_available")
    ebikes = _active_total_sql("num_ebikes_available")
    aggregations = to_aliased_columns(
        stations_reporting="count(*)",
        active_stations="count_if(is_active)",
        bikes_available=bikes,
        ebikes_available=ebikes,
        docks_available=_active_total_sql("num_docks_available"),
        disabled_bikes=_active_total_sql("num_bikes_disabled"),
        disabled_docks=_active_total_sql("num_docks_disabled"),
        no_bikes="count_if(is_active AND num_bikes_available = 0)",
        no_docks="count_if(is_active AND num_docks_available = 0)",
        near_empty=f"count_if(is_active AND bike_share <= {NEAR_EMPTY_SHARE})",
        near_full=f"count_if(is_active AND bike_share >= {NEAR_FULL_SHARE})",
        ebike_share=ratio(F.expr(ebikes), F.expr(bikes)),
        # The exact median is cheap: it keeps one counter per distinct share, and ratios of dock counts have few values.
        median_bike_share="median(if(is_active, bike_share, NULL))",
    )
    return with_availability(polls).groupBy("fetched_at").agg(*aggregations)


def snapshot_changes(silver: DataFrame, fetch_times: list[datetime]) -> DataFrame:
    """Compare each station's presence and inventory between the two latest polls.

    ``fetch_times`` must be sorted newest first. The result is empty if fewer than two are given.
    """
    latest_times = fetch_times[:2] if len(fetch_times) >= 2 else []
    current_at, previous_at = (
        F.lit(time).cast("timestamp") for time in latest_times or (None, None)
    )

    def value_at(fetch_time: Column, name: str) -> Column:
        return F.max(F.when(F.col("fetched_at") == fetch_time, F.col(name)))

    def compute_change(name: str) -> Column:
        return value_at(current_at, name).cast("bigint") - value_at(previous_at, name)

    is_current = F.max("fetched_at") == current_at
    aggregations = to_aliased_columns(
        presence=F.when(F.count("*") == 2, "both")
        .when(is_current, "added")
        .otherwise("removed"),
        previous_at=previous_at,
        current_at=current_at,
        elapsed_minutes=elapsed(previous_at, current_at),
        bikes_previous=value_at(previous_at, "num_bikes_available"),
        bikes_current=value_at(current_at, "num_bikes_available"),
        bike_change=compute_change("num_bikes_available"),
        dock_change=compute_change("num_docks_available"),
    )
    return get_polls_at(silver, latest_times).groupBy("station_id").agg(*aggregations)


def summarize_changes(changes: DataFrame) -> DataFrame:
    """Return one row with counts of added, removed and changed stations, and the absolute and net bike change."""
    return changes.agg(
        *to_aliased_columns(
            elapsed_minutes="max(elapsed_minutes)",
            stations_added="count_if(presence = 'added')",
            stations_removed="count_if(presence = 'removed')",
            stations_in_both="count_if(presence = 'both')",
            stations_changed="count_if(bike_change <> 0)",
            absolute_bike_change="coalesce(sum(abs(bike_change)), 0)",
            net_bike_change="coalesce(sum(bike_change), 0)",
        )
    )


def _histogram(df: DataFrame, chart: str, value: Column, buckets: range) -> DataFrame:
    """Count rows per non-null integer value, including empty buckets; outliers are clipped to the outer buckets."""
    bucketed = df.select(
        clip(value, buckets.start, buckets.stop - 1).alias("id"),
        F.lit(1).alias("stations"),
    ).dropna()
    zero_counts = df.sparkSession.range(buckets.start, buckets.stop).withColumn(
        "stations", F.lit(0)
    )
    group_keys = to_aliased_columns(chart=F.lit(chart), bucket="int(id)")
    return (
        bucketed.union(zero_counts)
        .groupBy(*group_keys)
        .agg(F.sum("stations").alias("stations"))
    )


def build_availability_histograms(polls: DataFrame, changes: DataFrame) -> DataFrame:
    """Build histograms of stations by availability band, bike share and change in bike count."""
    active = with_availability(polls).filter("is_active")
    band = f"""CASE WHEN bike_share <= 0 THEN 0
                    WHEN bike_share <= {NEAR_EMPTY_SHARE} THEN 1
                    WHEN bike_share < {NEAR_FULL_SHARE} THEN 2
                    WHEN bike_share < 1 THEN 3
                    WHEN bike_share >= 1 THEN 4
                    ELSE 5 END"""
    share_bucket = f"if(available_slots > 0, {NUM_SHARE_BUCKETS}L * num_bikes_available DIV available_slots, NULL)"
    histograms = [
        _histogram(active, "band", F.expr(band), range(NUM_AVAILABILITY_BANDS)),
        _histogram(
            active, "bike_share", F.expr(share_bucket), range(NUM_SHARE_BUCKETS)
        ),
    ]

    # Cap the change axis at the 99th percentile so that outliers from rebalancing trucks do not stretch it.
    changed = changes.filter("bike_change <> 0").withColumn(
        "size", F.abs("bike_change")
    )
    p99 = exact_quantiles(changed, [], "size", {"p99": 0.99}).first()["p99"]
    if p99 is not None:
        histograms.append(
            _histogram(
                changed,
                "bike_change",
                F.col("bike_change"),
                range(-int(p99), int(p99) + 1),
            )
        )
    return union_all(histograms)


def build_watch_lists(
    snapshot: DataFrame, changes: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` stations per list: near empty and near full (by size), capacity gap and bike change."""
    measures = {
        "near_empty": f"if(bike_share <= {NEAR_EMPTY_SHARE}, available_slots, NULL)",
        "near_full": f"if(bike_share >= {NEAR_FULL_SHARE}, available_slots, NULL)",
        "capacity_gap": "nullif(abs(capacity_gap), 0)",
    }
    lists = {
        name: {"measure": f"if(is_active, {measure}, NULL)"}
        for name, measure in measures.items()
    }
    stations = snapshot.join(
        changes.select("station_id", "bike_change"), "station_id", "left"
    )
    candidates = unpivot_variants(
        stations,
        ["station_id", "station_name"],
        "list_name",
        {**lists, "bike_change": {"measure": "abs(bike_change)"}},
    ).filter("measure IS NOT NULL")
    ranked = top_k(
        candidates, k, [F.desc("measure"), "station_id"], "list_rank", by=["list_name"]
    )
    return ranked.select(
        "list_name", "list_rank", "station_id", "station_name", "measure"
    )


def cell_availability(snapshot: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count stations, bikes and docks per weather cell; stations missing from the lookup are ``unmapped``."""
    keys = ["station_id", "lat", "lon"]
    joined = snapshot.join(lookup.select(*keys, "location_id"), keys, "left").fillna(
        {"location_id": UNMAPPED}
    )
    cells = joined.groupBy("location_id").agg(
        *to_aliased_columns(
            stations="count(*)",
            active_stations="count_if(is_active)",
            bikes_available=_active_total_sql("num_bikes_available"),
            docks_available=_active_total_sql("num_docks_available"),
        )
    )
    return cells.withColumn(
        "bike_share",
        ratio("bikes_available", F.expr("bikes_available + docks_available")),
    )


def summarize_mapping_coverage(cells: DataFrame) -> DataFrame:
    """Summarize ``cell_availability`` in one row: cell count, mapped and unmapped stations, and cell statistics."""
    is_mapped = f"location_id <> '{UNMAPPED}'"
    return cells.agg(
        *to_aliased_columns(
            cells=f"count_if({is_mapped})",
            mapped_stations=f"coalesce(sum(stations) FILTER (WHERE {is_mapped}), 0)",
            unmapped_stations=f"coalesce(sum(stations) FILTER (WHERE NOT {is_mapped}), 0)",
            median_stations_per_cell=f"median(if({is_mapped}, stations, NULL))",
            **{
                f"{agg}_cell_bike_share": f"{agg}(if({is_mapped}, bike_share, NULL))"
                for agg in ("min", "mean", "max")
            },
        )
    )
