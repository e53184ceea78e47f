"""Jobs that report platform costs and check them against the budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import costs
from stationflow.plans.run import RunContext
from stationflow.settings import DEFAULTS, Settings


def _priced_usage(run: RunContext) -> DataFrame:
    return costs.price_usage(run.table("billing_usage"), run.table("list_prices"))


def budget_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check this month's and today's spend against the budget; in strict mode, fail if either exceeds it."""
    run = RunContext(spark, data_dir, settings)
    status = costs.budget_status(_priced_usage(run), settings.today, settings.budget)
    run.enforce(status.filter("over_budget"), "the platform is over budget")
    return status


def daily_cost(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily costs for the last two weeks, using the prices effective at the time of usage."""
    return costs.daily_cost(
        _priced_usage(RunContext(spark, data_dir, settings)), settings.today
    )


def usage_by_source(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute daily usage and cost to the originating notebook, job or product."""
    return costs.usage_by_source(_priced_usage(RunContext(spark, data_dir, settings)))
