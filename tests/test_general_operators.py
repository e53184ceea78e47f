"""Test the general operators against brute-force implementations on random data with a skewed key."""

import math
import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationflow.errors import DataQualityError, SchemaError
from stationflow.functions.calendar import NEW_YORK
from stationflow.functions.geo import EARTH_RADIUS_KM
from stationflow.functions.instants import DAY, MINUTE
from stationflow.operators import checks, compare, keys, ranking, rows
from stationflow.operators.nearest import with_nearest_site
from stationflow.operators.timeline import Timeline, asof_join
from tests.builders import at, records, collect_sorted_tuples, values


def random_times(seed, count):
    rng = random.Random(seed)
    return sorted(
        {(rng.choice("aaabc"), at(rng.randrange(3000))) for _ in range(count)}
    )


@pytest.mark.parametrize("block", [7 * MINUTE, 30 * DAY])
def test_asof_join_finds_latest_version_across_empty_blocks(frame, block):
    times = [*random_times(1, 300), ("lonely", at(5))]
    changes = random_times(2, 25)
    times += changes[:5]
    versions = [
        (key, time, None if i % 4 == 0 else i) for i, (key, time) in enumerate(changes)
    ]
    left = frame(times, "k string, t timestamp")
    right = frame(versions, "k string, since timestamp, v int")
    joined = records(asof_join(left, right, ["k"], "t", "since", block))
    assert len(joined) == len(times)
    for row in joined:
        candidates = [
            (since, v)
            for k, since, v in versions
            if k == row["k"] and since <= row["t"]
        ]
        assert (row["since"], row["v"]) == (
            candidates[-1] if candidates else (None, None)
        )


def test_timeline_finds_previous_and_next_times_across_blocks(frame):
    times = random_times(3, 120)
    timeline = Timeline(["k"], "t", 20 * MINUTE)
    blocks = timeline.split(frame(times, "k string, t timestamp"), before=45 * MINUTE)
    result_df = timeline.merge(
        timeline.with_next_time(timeline.with_previous_time(blocks, "before"), "after")
    )
    expected_pairs = [(a[0], a[1], b[1]) for a, b in pairwise(times) if a[0] == b[0]]
    assert (
        collect_sorted_tuples(result_df.dropna(subset="before"), "k", "before", "t")
        == expected_pairs
    )
    assert (
        collect_sorted_tuples(result_df.dropna(subset="after"), "k", "t", "after")
        == expected_pairs
    )


def test_ranks_and_quantiles_match_in_memory_reference(frame):
    rng = random.Random(4)
    data = [
        (rng.choice(["hot", "hot", "x", None]), i, rng.choice([1.0, rng.random()]))
        for i in range(500)
    ]
    df = frame([*data, ("single", 500, 2.0)], "g string, id int, v double")
    ranks = {
        row["id"]: row["r"]
        for row in records(ranking.with_rank(df, ["g"], [F.desc("v"), "id"], "r"))
    }
    quantiles = {
        row["g"]: row
        for row in records(
            ranking.exact_quantiles(df, ["g"], "v", {"low": 0.13, "mid": 0.5})
        )
    }
    for group in ("hot", "x", None):
        group_rows = sorted(
            (row for row in data if row[0] == group), key=lambda row: (-row[2], row[1])
        )
        assert [ranks[row[1]] for row in group_rows] == list(
            range(1, len(group_rows) + 1)
        )
        expected = np.quantile([row[2] for row in group_rows], [0.13, 0.5])
        assert [quantiles[group]["low"], quantiles[group]["mid"]] == pytest.approx(
            expected
        )
    assert quantiles["single"]["low"] == 2.0


def test_running_totals_accumulate_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        totals = ranking.with_running_totals(
            spark.range(1000).withColumn("g", F.expr("id < 10")), ["g"], ["id"], ["id"]
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert values(totals, "running_id", "id") == [
        *np.cumsum(range(10)),
        *np.cumsum(range(10, 1000)),
    ]


def great_circle_km(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(haversine, 1)))


@pytest.mark.parametrize(
    ("limit_km", "crowd"), [(0.2, 256), (10, 256), (None, 256), (10, 2), (None, 2)]
)
def test_nearest_site_matches_brute_force_search(frame, limit_km, crowd):
    rng = random.Random(5)

    def sample_coords(lat, lon, spread, count):
        return [
            (lat + rng.uniform(-spread, spread), lon + rng.uniform(-spread, spread))
            for _ in range(count)
        ]

    sites = [*sample_coords(40.7, -74, 0.02, 150), (10.0, 179.9995), (89.9995, 10.0)]
    sites.append(sites[0])
    points = [
        *sample_coords(40.7, -74, 0.02, 80),
        *sample_coords(40.7, -74, 0.3, 40),
        *sample_coords(0, 0, 89, 30),
        sites[0],
        sites[0],
    ]
    points += [(10.0, -179.9995), (89.9995, -170.0), (-40.7, 106.0)]
    invalid_coords = [(None, 1.0), (math.nan, 1.0), (95.0, 1.0)]
    points_df = frame(
        [(i, *point) for i, point in enumerate(points + invalid_coords)],
        "id int, lat double, lon double",
    )
    sites_df = frame(
        [(i, *point) for i, point in enumerate(sites + invalid_coords)],
        "site int, lat double, lon double",
    )

    actual = records(
        with_nearest_site(points_df, sites_df, "site", limit_km, crowd), "id"
    )
    assert [row["site"] for row in actual[len(points) :]] == [None] * len(
        invalid_coords
    )
    for point, row in zip(points, actual, strict=False):
        distance, site = min(
            (great_circle_km(point, site), i) for i, site in enumerate(sites)
        )
        expected = (
            (site, pytest.approx(distance))
            if distance <= (limit_km or math.inf)
            else (None, None)
        )
        assert (row["site"], row["distance_km"]) == expected


def test_duplicates_conflict_when_values_or_null_positions_differ(frame):
    data = [
        ("same", 1, None),
        ("same", 1, None),
        ("moved", 1, None),
        ("moved", None, 1),
        ("value", 1, 1),
        ("value", 1, 2),
    ]
    deduplicated_df = keys.deduplicate_and_flag_conflicts(
        frame(data, "k string, a int, b int"), ["k"]
    )
    assert values(deduplicated_df.filter("is_conflicting"), "k") == ["moved", "value"]
    assert records(keys.drop_conflicts(deduplicated_df)) == [
        {"k": "same", "a": 1, "b": None}
    ]


def test_first_by_and_last_by_select_entire_rows(frame):
    df = frame(
        [("a", 1, 9), ("a", 2, None), ("a", 1, 3), ("a", None, 7)],
        "k string, t int, v int",
    )
    assert collect_sorted_tuples(keys.first_by(df, ["k"], ["t"]), "t", "v") == [
        (None, 7)
    ]
    assert collect_sorted_tuples(keys.last_by(df, ["k"], ["t"]), "t", "v") == [
        (2, None)
    ]
    assert collect_sorted_tuples(
        keys.first_by(df.dropna(), ["k"], [-F.col("t")]), "t", "v"
    ) == [(1, 3)]


def test_salted_join_matches_unsalted_join(frame):
    skewed_df = frame(
        [(i, "hot" if i % 3 else f"k{i % 7}") for i in range(90)] + [(90, None)],
        "id int, k string",
    )
    facts_df = frame(
        [(key, v) for key in ("hot", "k1", "other", None) for v in (1, 2, 2)],
        "k string, v int",
    )
    joined_df = keys.salted_join(skewed_df, facts_df, ["k"], "id", slice_size=4)
    assert collect_sorted_tuples(joined_df, "k", "id", "v") == collect_sorted_tuples(
        skewed_df.join(facts_df, "k"), "k", "id", "v"
    )


def test_summarize_join_keys(frame):
    left = frame([("a",), ("b",), ("b",)], "k string")
    right = frame([("b",), ("c",), ("d",)], "k string")
    expected = {
        "matched": 1,
        "left_only": 1,
        "right_only": 2,
        "left_repeated": 1,
        "right_repeated": 0,
    }
    assert records(keys.summarize_join_keys(left, right, ["k"])) == [expected]


def test_table_diff_counts_duplicates_and_requires_matching_schemas(frame):
    saved = frame([(1,), (1,), (1,), (None,)], "v int")
    rebuilt = frame([(1,), (None,), (2,)], "v int")
    assert collect_sorted_tuples(
        compare.table_diff(saved, rebuilt), "side", "v", "surplus"
    ) == [("rebuilt", 2, 1), ("saved", 1, 2)]
    with pytest.raises(SchemaError):
        compare.table_diff(saved, frame([(1,)], "v bigint"))


def test_fingerprint_ignores_order_but_not_content(frame):
    def digest(data):
        return compare.fingerprint(frame(data, "a int, b int"))

    assert (
        digest([(1, None), (2, 3)])
        == digest([(2, 3), (1, None)])
        != digest([(None, 1), (2, 3)])
    )


def test_require_valid_reports_all_violations(frame):
    df = frame([("a", 1), ("a", -1), (None, 2)], "k string, v int")
    checks.require_valid(df.filter("v = 1"), "t", ["k"], {"negative": "v < 0"}, rows=1)
    with pytest.raises(
        DataQualityError,
        match="negative: 1; missing_keys: 1; repeated_keys: 1; 3 rows instead of 4",
    ):
        checks.require_valid(df, "t", ["k"], {"negative": "v < 0"}, rows=4)


def test_unpivot_and_pivot_round_trip(frame):
    wide_df = frame([(1, 0.1, None), (2, 0.3, 0.4)], "id int, p_a double, p_b double")
    long_df = rows.unpivot_variants(
        wide_df, ["id"], "outcome", {"a": {"p": "p_a"}, "b": {"p": "p_b"}}
    )
    assert records(
        rows.pivot_variants(long_df, ["id"], "outcome", ["a", "b"], ["p"]), "id"
    ) == records(wide_df, "id")


def test_filter_time_range_and_get_latest_batch(frame):
    df = frame([(at(m),) for m in (0, 5, 10, 10, 15)] + [(None,)], "t timestamp")
    assert values(
        rows.filter_time_range(df, "t", at(10), at(15), warmup=5 * MINUTE), "t"
    ) == [at(5), at(10), at(10)]
    assert values(rows.get_latest_batch(df, "t", at(14)), "t") == [at(10), at(10)]
    assert values(rows.get_latest_batch(df, "t"), "t") == [at(15)]
    assert rows.get_latest_batch(df, "t", at(-1)).isEmpty()
