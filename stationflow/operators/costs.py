"""Compute platform costs from metered usage and an effective-dated price list. All monetary values are decimals."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from stationflow.functions.columns import to_aliased_columns
from stationflow.functions.instants import DAY, floor_time
from stationflow.operators.rows import unpivot_variants


@dataclass(frozen=True)
class Budget:
    """Spending limits in dollars."""

    monthly: Decimal = Decimal(900)
    daily: Decimal = Decimal(100)


DEFAULT_BUDGET = Budget()


def price_schedule(prices: DataFrame) -> DataFrame:
    """Build non-overlapping price intervals per SKU, so the price join never duplicates usage rows.

    Where price list periods overlap, all of them apply and the interval's price is the sum of their prices.
    """
    periods = prices.filter(
        "pricing.default IS NOT NULL AND (price_end_time <= price_start_time) IS NOT TRUE"
    )
    boundaries = {
        "start": {
            "valid_from": "price_start_time",
            "price": "pricing.default",
            "periods": "1",
        },
        "end": {
            "valid_from": "price_end_time",
            "price": "-pricing.default",
            "periods": "-1",
        },
    }
    price_changes = unpivot_variants(periods, ["sku_name"], "edge", boundaries).filter(
        "valid_from IS NOT NULL"
    )
    sku_window = Window.partitionBy("sku_name").orderBy("valid_from")
    intervals = price_changes.select(
        "sku_name",
        "valid_from",
        F.lead("valid_from").over(sku_window).alias("valid_to"),
        F.sum("price").over(sku_window).cast(_summed_price_type(prices)).alias("price"),
        F.sum("periods").over(sku_window).alias("periods"),
    )
    return intervals.filter("periods > 0").drop("periods")


def _summed_price_type(prices: DataFrame) -> DataType:
    """Return the price type with the same scale and extra precision for overlaps. Spark's wider sum type would round costs."""
    price_type = prices.schema["pricing"].dataType["default"].dataType
    return (
        DecimalType(min(price_type.precision + 3, 38), price_type.scale)
        if isinstance(price_type, DecimalType)
        else price_type
    )


def price_usage(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Add each record's ``cost`` using the price effective at its start time, or null if no price applies.

    Joining on SKU and day reduces skew from a dominant SKU and leaves few intervals to check per record.
    """
    usage_with_day = usage.withColumn("_day", floor_time("usage_start_time", DAY))
    daily_prices = (
        usage_with_day.selectExpr("sku_name", "_day AS priced_day")
        .distinct()
        .join(price_schedule(prices), "sku_name")
    )
    started_prices = daily_prices.filter(
        floor_time("valid_from", DAY) <= F.col("priced_day")
    )
    schedule = started_prices.filter(
        "(valid_to > priced_day) IS NOT FALSE"
    ).withColumnRenamed("sku_name", "priced_sku")
    join_condition = """sku_name = priced_sku AND _day = priced_day AND usage_start_time >= valid_from
                  AND (usage_start_time < valid_to OR valid_to IS NULL)"""
    return usage_with_day.join(schedule, F.expr(join_condition), "left").selectExpr(
        *usage.columns, "usage_quantity * price AS cost"
    )


def _sum_or_zero(column: str, condition: Column | None = None) -> Column:
    return F.coalesce(
        F.sum(column if condition is None else F.when(condition, F.col(column))),
        F.lit(0),
    )


def _round_to_decimal(amount: Column, scale: int) -> Column:
    return F.round(amount, scale).cast(f"decimal(18, {scale})")


def budget_status(
    priced_usage: DataFrame, today: date, budget: Budget = DEFAULT_BUDGET
) -> DataFrame:
    """Return one row with month-to-date and today's spend, and whether each strictly exceeds its limit."""
    month_cost = _sum_or_zero("cost")
    today_cost = _sum_or_zero("cost", F.col("usage_date") == today)
    over_monthly = month_cost > budget.monthly
    over_daily = today_cost > budget.daily
    return priced_usage.filter(F.col("usage_date") >= today.replace(day=1)).agg(
        *to_aliased_columns(
            month_to_date_usd=_round_to_decimal(month_cost, 2),
            today_usd=_round_to_decimal(today_cost, 2),
            over_monthly=over_monthly,
            over_daily=over_daily,
            over_budget=over_monthly | over_daily,
        )
    )


def daily_cost(priced_usage: DataFrame, today: date, days: int = 14) -> DataFrame:
    """Return the total cost for each day with priced usage, starting ``days`` days before ``today``."""
    recent_usage = priced_usage.filter(
        (F.col("usage_date") >= today - timedelta(days)) & F.isnotnull("cost")
    )
    return recent_usage.groupBy("usage_date").agg(
        _round_to_decimal(F.sum("cost"), 2).alias("cost_usd")
    )


def usage_by_source(priced_usage: DataFrame) -> DataFrame:
    """Aggregate daily units and cost by notebook, falling back to job and then product."""
    source = "coalesce(usage_metadata.notebook_path, usage_metadata.job_id, billing_origin_product, 'unknown')"
    return priced_usage.groupBy("usage_date", F.expr(source).alias("source")).agg(
        *to_aliased_columns(
            units=_round_to_decimal(_sum_or_zero("usage_quantity"), 3),
            unpriced_units=_round_to_decimal(
                _sum_or_zero("usage_quantity", F.isnull("cost")), 3
            ),
            cost_usd=_round_to_decimal(_sum_or_zero("cost"), 2),
            latest_usage_recorded="max(usage_end_time)",
        )
    )
