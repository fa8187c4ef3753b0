"""Plant reading jobs over the equipment readings table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.jobs.common import AS_OF, tables
from ledgerspark.plans import operations as op

# Site of the standard weekly scorecard.
SCORECARD_SITE = "North Basin"


def feedstock_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Daily feedstock metrics per site with tons and gallons totals."""
    (readings,) = tables(spark, root, "equipment_reading")
    return op.feedstock_volumes(readings)


def feedstock_weekly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Weekly feedstock metrics per site."""
    return op.weekly_totals(feedstock_volumes(spark, root))


def gas_yield_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly gas per ton of feedstock and flared share per site."""
    (readings,) = tables(spark, root, "equipment_reading")
    return op.gas_yield(readings)


def weekly_scorecard(spark: SparkSession, root: str, as_of: _dt.date = AS_OF,
                     site: str = SCORECARD_SITE) -> DataFrame:
    """Weekly equipment scorecard of one site."""
    (readings,) = tables(spark, root, "equipment_reading")
    return op.weekly_scorecard(readings, as_of, sites=[site])


def weekly_scorecard_all_sites(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Weekly equipment scorecard of every site in one pass."""
    (readings,) = tables(spark, root, "equipment_reading")
    return op.weekly_scorecard(readings, as_of, sites=None)


def daily_equipment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily count, total and range of readings per equipment."""
    (readings,) = tables(spark, root, "equipment_reading")
    return op.daily_equipment_totals(readings)


def daily_readings_filled(spark: SparkSession, root: str) -> DataFrame:
    """Daily values per meter without holes, filled-in days marked."""
    return op.filled_days(daily_equipment_totals(spark, root))


def observed_reading_days(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Distinct reading days in the scorecard windows."""
    (readings,) = tables(spark, root, "equipment_reading")
    return op.observed_days(readings, as_of)


def late_readings(spark: SparkSession, root: str) -> DataFrame:
    """Late-arriving readings per site and day."""
    (readings,) = tables(spark, root, "equipment_reading")
    return op.late_readings(readings)


def reading_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Readings outside the 5th-95th percentile band of their site and group."""
    from ledgerspark.plans import approximate as ap

    (readings,) = tables(spark, root, "equipment_reading")
    return op.reading_outliers(readings, ap.reading_quantiles(readings))
