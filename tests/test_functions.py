"""Edge-case tests for column expressions."""

import math
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from stationflow.functions import calendar, geo, parsing, scores
from stationflow.functions.columns import fraction_sort_key, is_sampled
from stationflow.functions.instants import (
    HOUR,
    MINUTE,
    Period,
    ceil_time,
    floor_time,
    time_steps,
    utc,
)
from tests.builders import START, at, records, values


@pytest.fixture(scope="module")
def check(frame):
    """Return a helper that asserts an expression over column ``x`` gives the expected output for each input."""

    def assert_expression(expression, cases, data_type="string"):
        input_df = frame(list(enumerate(cases)), f"i int, x {data_type}")
        assert (
            dict(
                zip(
                    cases,
                    values(input_df.withColumn("y", expression), "y", "i"),
                    strict=True,
                )
            )
            == cases
        )

    return assert_expression


def test_parse_int_accepts_only_signed_32_bit_integers(check):
    invalid_cases = dict.fromkeys(
        [
            "1.5",
            "5.",
            "",
            " ",
            "n/a",
            "2147483648",
            "1e3",
            "5\n",
            "\t5",
            "1 2",
            "٣",
            None,
        ]
    )
    check(
        parsing.parse_int("x"),
        {"7": 7, " 7 ": 7, "+7": 7, "007": 7, "-2147483648": -(2**31), **invalid_cases},
    )


def test_parse_count_or_flag_accepts_booleans_and_rejects_padding(check):
    check(
        parsing.parse_count_or_flag("x"),
        {"true": 1, "false": 0, "-3": -3, "+3": 3, " 3": None, "yes": None},
    )


def test_parse_bool(check):
    cases = {
        "1": True,
        " YES ": True,
        "t": True,
        "0": False,
        "False": False,
        "n": False,
        "2": None,
        "y\n": None,
    }
    check(
        parsing.parse_bool("x"),
        {
            **cases,
            "true": True,
            "y": True,
            "f": False,
            "no": False,
            "on": None,
            "": None,
        },
    )


def test_parse_double(check):
    cases = {
        "40.5": 40.5,
        " -1e2 ": -100.0,
        ".5": 0.5,
        "-Infinity": -math.inf,
        "40,5": None,
        "1d": None,
        "0x1p3": None,
    }
    check(parsing.parse_double("x"), cases)
    check(F.isnan(parsing.parse_double("x")), {"NaN": True, "1": False})


def test_parse_epoch_seconds_rejects_milliseconds_and_signs(check):
    check(
        parsing.parse_epoch_seconds("x"),
        {" 1759312800 ": START, "1759312800000": None, "-5": None, "+5": None},
    )
    check(
        parsing.parse_epoch_seconds("x"),
        {"1759312800": START, "+759312800": None, "759312800\n": None},
    )


def test_parse_timestamp_accepts_iso_8601(check):
    equivalent_inputs = [
        "2025-10-01T10:00",
        "2025-10-01T10:00Z",
        "2025-10-01T06:00:00-04:00",
        "2025-10-01T10:00:00.000+00:00",
    ]
    check(
        parsing.parse_timestamp("x"),
        {
            **dict.fromkeys(equivalent_inputs, START),
            "2025": None,
            "2025-13-01T10:00": None,
            "now": None,
        },
    )


@pytest.mark.parametrize(
    ("value", "data_type"),
    [
        (1759312800, "bigint"),
        (1759312800999, "bigint"),
        (1759312800.9, "double"),
        (Decimal("1759312800.50"), "decimal(12, 2)"),
        ("1759312800", "string"),
        ("2025-10-01 10:00:00", "string"),
        (datetime(2025, 10, 1, 10), "timestamp_ntz"),
    ],
)
def test_coerce_timestamp_converts_supported_types(frame, value, data_type):
    df = frame([(value,)], f"x {data_type}")
    assert values(
        df.select(parsing.coerce_timestamp("x", df.schema["x"].dataType).alias("y")),
        "y",
    ) == [START]


def test_timestamp_rounding_and_sequences(check):
    check(
        ceil_time("x", 15 * MINUTE),
        {at(0): at(0), at(0.01): at(15), None: None},
        "timestamp",
    )
    check(
        floor_time("x", HOUR),
        {at(59): at(0), utc("1969-12-31T23:30"): utc("1969-12-31T23:00")},
        "timestamp",
    )
    check(
        time_steps("x", F.lit(at(70)), HOUR),
        {at(0): [at(0), at(60)], at(71): None, None: None},
        "timestamp",
    )


def test_period_is_half_open(check):
    period = Period(at(1), at(180))
    check(period.ticks(HOUR), {"any": [at(60), at(120)]})
    assert len(period.tick_micros(HOUR)) == 2


def test_local_hour_repeats_when_dst_ends(check):
    cases = {
        utc("2025-11-02T05:30"): "2025-11-02 01:30",
        utc("2025-11-02T06:30"): "2025-11-02 01:30",
    }
    check(calendar.local_label("x", calendar.NEW_YORK), cases, "timestamp")


def test_daily_harmonics_for_saturday_at_6am(frame):
    df = frame([(utc("2025-10-04T10:00:00.900"),)], "x timestamp")
    row = records(
        df.withColumns(calendar.daily_harmonics("x", calendar.NEW_YORK)).drop("x")
    )[0]
    expected = {
        "hour": 6,
        "weekend": 1,
        "hour_sin_1": 1,
        "hour_cos_1": 0,
        "hour_sin_2": 0,
        "hour_cos_2": -1,
    }
    assert row == pytest.approx(expected)


def test_geo_distances_and_grid_cells(check):
    zero, longitude = F.lit(0.0), F.lit(-74.005)
    distances = {1.0: 111.1951, 180.0: 20015.1144, None: None}
    check(F.round(geo.haversine_km(zero, zero, zero, "x"), 4), distances, "double")
    check(
        geo.geographic_cell("x", longitude),
        {40.7549: "-1:6", 40.695: "-1:-1", None: "unknown"},
        "double",
    )
    check(
        geo.weather_cell_id("x", longitude),
        {40.7: "hrrr_40.700000_-74.005000", None: None},
        "double",
    )
    check(
        geo.has_invalid_coordinates("x", longitude),
        {90.0: False, 90.1: True, math.nan: True, None: False},
        "double",
    )


def test_log_loss_is_null_for_null_probability(check):
    check(
        F.round(scores.log_loss("x", F.lit(1)), 3),
        {0.5: 0.693, 0.0: 27.631, None: None},
        "double",
    )


def test_fractions_are_ordered_beyond_double_precision(frame):
    large_int = 10**15
    pairs = [
        (large_int - 1, large_int),
        (large_int, large_int + 1),
        (large_int - 2, large_int - 1),
        (1, 3),
        (0, 5),
        (7, 4),
    ]
    sorted_df = frame(pairs, "a bigint, b bigint").orderBy(fraction_sort_key("a", "b"))
    assert [tuple(row) for row in sorted_df.collect()] == sorted(
        pairs, key=lambda pair: Fraction(*pair)
    )


def test_sampling_depends_only_on_key_and_seed(spark):
    def sample_ids(n_partitions, seed):
        return values(
            spark.range(20_000, numPartitions=n_partitions).filter(
                is_sampled(["id"], 0.1, seed)
            ),
            "id",
        )

    assert sample_ids(1, 1) == sample_ids(7, 1) != sample_ids(7, 2)
    assert abs(len(sample_ids(1, 1)) - 2000) < 1.8 * math.sqrt(20_000)
