"""Plant reading reports: daily feedstock volumes and the weekly equipment scorecard.

Readings are long-format rows ``(site_name, equipment_group, equipment_code,
metric_type, conversion_column, record_time, unit_value)``.  A reading's day
is the date of ``record_time``.  Every report is one scan of the readings
with conditional aggregates, however many rules or windows it has.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.columns import as_date, safe_ratio
from ledgerspark.operators.windows import append_subtotals, window_sums
from ledgerspark.sources.tables import require

MONEY = "decimal(18,2)"


@dataclass(frozen=True)
class Rule:
    """A metric's share of a reading: ``sign * unit_value`` when ``when`` holds."""

    metric: str
    when: Column
    sign: int = 1


def feedstock_rules() -> list[Rule]:
    """The six received-volume metrics and the readings each is summed from."""
    g, conv = F.col("equipment_group"), F.col("conversion_column")
    return [
        Rule("Liquid Waste Volume Received (T)", g == "Feedstock Reception Liquid Volume"),
        Rule("Liquid Waste Volume Received (T)", g == "Manure Volume", -1),
        Rule("FOG Waste Volume Received (T)", g == "Feedstock Reception FOG"),
        Rule("Solid Waste Volume Received (T)", g == "Feedstock Reception Solid"),
        Rule("SSO Waste Volume Received (T)", conv == "SSO_VALUE"),
        Rule("Packaged Waste Volume Received (T)", conv == "PACKAGED_VALUE"),
        Rule("Manure Volume Received (T)", g == "Feedstock Reception Manure"),
    ]


# Totals across the metrics of a site and day: (name, unit factor).
FEEDSTOCK_TOTALS = [("Feedstock Reception (Tons)", 1), ("Feedstock Reception (Gallons)", 240)]


def rule_sides(df: DataFrame, keys: list[str], value: str, rules: list[Rule]) -> DataFrame:
    """Per metric, key and sign: the sum of matching values (``__s``), NULL when all are NULL.

    Each row is exploded into the (metric, sign) pairs of the rules it
    matches, so a row matching two rules counts in both and the input is
    scanned once.
    """
    tags = F.array(*[F.when(r.when, F.struct(F.lit(r.metric).alias("metric"), F.lit(r.sign).alias("sign")))
                     for r in rules])
    # Rows matching no rule are dropped first; the test is on stored columns,
    # so it reaches the Parquet scan as a pushed filter.
    any_rule = rules[0].when
    for r in rules[1:]:
        any_rule = any_rule | r.when
    tagged = (df.where(any_rule).select(*keys, F.col(value).alias("__v"), F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("__t"))
              .select(*keys, "__v", F.col("__t.metric").alias("metric"), F.col("__t.sign").alias("__sign")))
    return tagged.groupBy("metric", *keys, "__sign").agg(F.sum("__v").alias("__s"))


def combine_sides(sides: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Signed sides to one value per metric and key; a side holding only NULLs gives NULL."""
    return (sides.groupBy("metric", *keys)
            .agg(F.when(F.count_if(F.col("__s").isNull()) > 0, F.lit(None))
                 .otherwise(F.sum(F.col("__s") * F.col("__sign"))).cast(MONEY).alias(value)))


def rule_metrics(df: DataFrame, keys: list[str], value: str, rules: list[Rule]) -> DataFrame:
    """One signed sum per rule metric and key, in long format ``(metric, *keys, value)``.

    Each row is exploded into the (metric, sign) pairs of the rules it
    matches, so a row matching two rules counts in both and the input is
    scanned once.  Within a metric, each signed side skips NULL values; a side
    holding only NULLs makes the metric NULL, and a side without rows counts 0.
    A metric with no matching row has no output row.
    """
    return combine_sides(rule_sides(df, keys, value, rules), keys, value)


def append_totals(metrics: DataFrame, keys: list[str], value: str, totals: list[tuple[str, int]]) -> DataFrame:
    """Add one row per key for each total: the sum of its metric values times a factor."""
    base = metrics.groupBy(*keys).agg(F.sum(value).alias("__sum"))
    factors = F.array(*[F.struct(F.lit(n).alias("metric"), F.lit(f).alias("factor")) for n, f in totals])
    tot = (base.select(*keys, "__sum", F.explode(factors).alias("__f"))
           .select(F.col("__f.metric").alias("metric"), *keys,
                   (F.col("__sum") * F.col("__f.factor")).cast(MONEY).alias(value)))
    return metrics.unionByName(tot)


def _reading_days(readings: DataFrame) -> DataFrame:
    return readings.withColumn("record_date", as_date("record_time"))


FEEDSTOCK_KEYS = ["site_name", "record_date"]


def feedstock_sides(readings: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Signed per-rule sums of readings per site and day (the additive part of the volumes)."""
    require(readings, ["site_name", "equipment_group", "conversion_column", "record_time", "unit_value"],
            "equipment_reading")
    return rule_sides(_reading_days(readings), FEEDSTOCK_KEYS, "unit_value", rules or feedstock_rules())


def feedstock_from_sides(sides: DataFrame, totals: list[tuple[str, int]] = FEEDSTOCK_TOTALS) -> DataFrame:
    """Daily metrics and totals from :func:`feedstock_sides` rows."""
    metrics = combine_sides(sides, FEEDSTOCK_KEYS, "unit_value")
    out = append_totals(metrics, FEEDSTOCK_KEYS, "unit_value", totals)
    return out.select("metric", "site_name", "record_date", F.col("unit_value").alias("value"))


def feedstock_volumes(readings: DataFrame, rules: list[Rule] | None = None,
                      totals: list[tuple[str, int]] = FEEDSTOCK_TOTALS) -> DataFrame:
    """Daily received-volume metrics per site, plus their totals in tons and gallons."""
    return feedstock_from_sides(feedstock_sides(readings, rules), totals)


def weekly_totals(volumes: DataFrame) -> DataFrame:
    """Weekly sums of daily metric rows; ``days`` counts contributing dates."""
    return (volumes.groupBy("metric", "site_name", F.trunc("record_date", "week").alias("week_start"))
            .agg(F.sum("value").cast(MONEY).alias("value"), F.countDistinct("record_date").alias("days")))


def gas_yield(readings: DataFrame) -> DataFrame:
    """Gas per ton of feedstock received, and the share of it that was flared, per site and week (from Monday).

    ``tons`` adds up the daily feedstock total in tons.  Gas groups are compared
    without surrounding spaces.  A sum without any value is NULL; in
    ``gas_total`` and ``flare_share`` one missing gas sum counts 0 beside the other.
    """
    volumes = feedstock_volumes(readings)
    week = F.trunc("record_date", "week").alias("week_start")
    none = F.lit(None).cast(MONEY)
    tons = (volumes.where(F.col("metric") == FEEDSTOCK_TOTALS[0][0])
            .select("site_name", week, F.col("value").alias("tons"), none.alias("chp"), none.alias("flare")))
    group = F.trim("equipment_group")
    gas = (_reading_days(readings.where(group.isin("Gas to CHP", "Gas to Flare")))
           .select("site_name", week, none.alias("tons"), F.when(group == "Gas to CHP", F.col("unit_value")).alias("chp"),
                   F.when(group == "Gas to Flare", F.col("unit_value")).alias("flare")))
    weeks = tons.unionByName(gas).groupBy("site_name", "week_start").agg(
        F.sum("tons").cast(MONEY).alias("tons"), F.sum("chp").cast(MONEY).alias("gas_to_chp"),
        F.sum("flare").cast(MONEY).alias("gas_to_flare"))
    total = F.coalesce(F.col("gas_to_chp") + F.col("gas_to_flare"), "gas_to_chp", "gas_to_flare").cast(MONEY)
    return weeks.withColumn("gas_total", total).withColumns({
        "gas_per_ton": safe_ratio("gas_total", "tons"),
        "flare_share": safe_ratio(F.coalesce("gas_to_flare", F.lit(0)), F.col("gas_total"))})


def daily_equipment_totals(readings: DataFrame) -> DataFrame:
    """Row count, total and range of readings per site, trimmed group, equipment and day."""
    r = _reading_days(readings)
    return (r.groupBy("site_name", F.trim("equipment_group").alias("equipment_group"), "equipment_code",
                      "record_date")
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("unit_value").cast(MONEY).alias("value_total"),
                 F.min("unit_value").cast(MONEY).alias("value_min"),
                 F.max("unit_value").cast(MONEY).alias("value_max")))


def filled_days(totals: DataFrame) -> DataFrame:
    """Every calendar day of each meter from its first to its last value, missing ones on a straight line between neighbours.

    ``totals`` are the rows of :func:`daily_equipment_totals`; a meter is a site,
    group and equipment.  ``gap_days`` is 0 on a day with a value, else the
    length of the run of missing days around it.  Each value generates the days
    up to the next one, so nothing is joined to a calendar.
    """
    meter = ["site_name", "equipment_group", "equipment_code"]
    following = Window.partitionBy(*meter).orderBy("record_date")
    days = (totals.where("equipment_code is not null and value_total is not null")
            .select(*meter, "record_date", F.col("value_total").cast("double").alias("value"))
            .withColumns({"step": F.datediff(F.lead("record_date").over(following), "record_date"),
                          "rise": F.lead("value").over(following) - F.col("value")}))
    rows = days.withColumn("later", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("step") - 1, F.lit(0)))))
    between = F.col("later") > 0
    return rows.select(
        *meter, F.date_add("record_date", F.col("later")).alias("record_date"),
        F.when(between, F.col("value") + F.col("rise") * F.col("later") / F.col("step")).otherwise(F.col("value")).alias("value"),
        F.when(between, F.col("step") - 1).otherwise(0).alias("gap_days"))


def late_readings(readings: DataFrame, grace_days: int = 2) -> DataFrame:
    """Per site and day: readings loaded on or after midnight ``grace_days`` after the day."""
    r = _reading_days(readings)
    due = F.date_add("record_date", grace_days).cast("timestamp_ntz")
    late = F.col("loaded_at") >= due
    delay = F.datediff(as_date("loaded_at"), F.col("record_date"))
    return (r.groupBy("site_name", "record_date")
            .agg(F.count(F.lit(1)).alias("readings"), F.count_if(late).alias("late"),
                 F.max(F.when(late, delay)).cast("int").alias("max_delay_days"),
                 F.sum(F.when(late, F.col("unit_value"))).cast(MONEY).alias("late_value")))


@dataclass(frozen=True)
class ScorecardWindows:
    """Date windows of the weekly scorecard for one as-of date (bounds inclusive).

    ``monday`` is the Monday on or before ``as_of``; on a Sunday that is six
    days back, so the card shows the week that just ended.  Prior weeks span
    eight days (Sunday to Sunday) and the trailing window 91 days.
    """

    as_of: _dt.date

    @property
    def monday(self) -> _dt.date:
        return self.as_of - _dt.timedelta(days=self.as_of.weekday())

    def day(self, n: int) -> _dt.date:
        return self.as_of + _dt.timedelta(days=n)

    def sums(self) -> dict[str, tuple[_dt.date, _dt.date]]:
        m, t = self.monday, self.as_of
        d = _dt.timedelta
        first = t.replace(day=1)
        out = {name: (m + d(days=i - 1), m + d(days=i - 1)) for i, name in enumerate(
            ["sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday"])}
        out.update({
            "wtd": (m - d(days=1), t - d(days=1)),
            "w1_to_date": (m - d(days=8), t - d(days=8)),
            "w1_total": (m - d(days=8), m - d(days=1)),
            "w2_total": (m - d(days=15), m - d(days=8)),
            "mtd": (first, t - d(days=1)),
            "trailing": (t - d(days=91), t - d(days=1)),
        })
        return out

    def day_counts(self) -> dict[str, tuple[_dt.date, _dt.date]]:
        m, t = self.monday, self.as_of
        d = _dt.timedelta
        first = t.replace(day=1)
        nxt = (first.replace(day=28) + d(days=4)).replace(day=1)
        return {
            "days_wtd": (m - d(days=1), t - d(days=1)),
            "days_mtd": (first, t - d(days=1)),
            "days_in_month": (first, nxt - d(days=1)),
            "days_trailing": (t - d(days=91), t - d(days=1)),
        }


def _day_range_filter(windows: dict[str, tuple[_dt.date, _dt.date]]) -> Column:
    """A filter on the raw timestamp covering every window, so the scan can skip the rest."""
    lo = min(a for a, _ in windows.values())
    hi = max(b for _, b in windows.values()) + _dt.timedelta(days=1)
    return (F.col("record_time") >= F.lit(_dt.datetime.combine(lo, _dt.time()))) & (
        F.col("record_time") < F.lit(_dt.datetime.combine(hi, _dt.time())))


def observed_days(readings: DataFrame, as_of: _dt.date) -> DataFrame:
    """One row: distinct days with any reading in each scorecard day-count window, table-wide."""
    w = ScorecardWindows(as_of).day_counts()
    days = _reading_days(readings.where(_day_range_filter(w))).select("record_date").distinct()
    d = F.col("record_date")
    return days.agg(*[F.count_if(d.between(F.lit(a), F.lit(b))).alias(n) for n, (a, b) in w.items()])


# Equipment groups shown on the scorecard, and those that get a subtotal row.
SCORECARD_GROUPS = [
    "Digester Dosing Volume", "Digester COD", "Digester ORP", "Digester pH", "Digester TIC",
    "Digester VFA", "Feedstock Storage COD", "Gas to CHP", "Gas to Flare", "CHP Gas Volume In",
]
SUBTOTAL_GROUPS = ["Gas to CHP", "Gas to Flare"]

SCORECARD_SUMS = ["sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday",
                  "wtd", "w1_to_date", "w1_total", "w2_total", "mtd", "trailing"]
DAY_COUNTS = ["days_wtd", "days_mtd", "days_in_month", "days_trailing"]


def weekly_scorecard(readings: DataFrame, as_of: _dt.date, sites: list[str] | None = None,
                     groups: list[str] = SCORECARD_GROUPS,
                     subtotal_groups: list[str] = SUBTOTAL_GROUPS) -> DataFrame:
    """Weekday values, to-date and trailing totals, averages and run rate per equipment.

    Rows are the distinct (group, equipment, site) of readings whose trimmed
    group is listed (``sites=None`` means every site); a reading of metric
    type ``VFA_TIC`` is labelled ``VFA/TIC``.  Sums match readings on the raw
    group, equipment and site (NULL matches nothing, an empty sum is NULL),
    all in one conditional aggregate.  Day counts are distinct reading days
    table-wide.  Listed gas groups add a ``Total <group>`` row per site whose
    sums and day counts add up its equipment rows.
    """
    require(readings, ["site_name", "equipment_group", "equipment_code", "metric_type", "record_time",
                       "unit_value"], "equipment_reading")
    win = ScorecardWindows(as_of)
    sums = win.sums()
    r = readings if sites is None else readings.where(F.col("site_name").isin(sites))
    label = F.when(F.col("metric_type") == "VFA_TIC", F.lit("VFA/TIC")).otherwise(F.col("equipment_group"))
    rows = (r.where(F.trim("equipment_group").isin(groups))
            .select(label.alias("equipment_group"), "equipment_code", "site_name").distinct())
    d = F.col("record_date")
    v = F.col("unit_value")
    measures = (_reading_days(r.where(_day_range_filter(sums)))
                .groupBy(F.col("equipment_group").alias("__g"), F.col("equipment_code").alias("__c"),
                         F.col("site_name").alias("__s"))
                .agg(*window_sums(v, d, sums)))
    card = rows.join(measures, (F.col("equipment_group") == F.col("__g")) & (F.col("equipment_code") == F.col("__c"))
                     & (F.col("site_name") == F.col("__s")), "left").drop("__g", "__c", "__s")
    # One row of table-wide day counts, attached as a scalar subquery.
    counts = observed_days(readings, as_of).select(F.struct(*DAY_COUNTS)).scalar()
    card = card.withColumn("__counts", counts)
    card = card.withColumns({c: F.col("__counts")[c] for c in DAY_COUNTS}).drop("__counts")
    allrows = append_subtotals(card, ["equipment_group", "equipment_code", "site_name"], "equipment_group",
                               SCORECARD_SUMS + DAY_COUNTS, F.trim("equipment_group").isin(subtotal_groups),
                               blank=["equipment_code"])
    wtd_avg = safe_ratio("wtd", "days_wtd")
    mtd_avg = safe_ratio("mtd", "days_mtd")
    return allrows.select(
        "equipment_group", "equipment_code", "site_name",
        *[F.col(c).cast(MONEY).alias(c) for c in
          ["sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "wtd"]],
        wtd_avg.alias("wtd_avg"),
        safe_ratio(wtd_avg, safe_ratio("w1_to_date", "days_wtd")).alias("vs_prior_week"),
        F.col("w1_total").cast(MONEY).alias("w1_total"), safe_ratio("w1_total", F.lit(7)).alias("w1_avg"),
        F.col("w2_total").cast(MONEY).alias("w2_total"), safe_ratio("w2_total", F.lit(7)).alias("w2_avg"),
        F.col("mtd").cast(MONEY).alias("mtd"), mtd_avg.alias("mtd_avg"),
        (mtd_avg * F.col("days_in_month").cast("double")).alias("run_rate"),
        safe_ratio("trailing", "days_trailing").alias("trailing_avg"),
    )


def reading_outliers(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Readings outside their site and group's plausibility limits ``[p05, p95]``.

    ``limits`` has ``site_name, equipment_group, p05, p95`` per trimmed group
    (see the approximate quantiles job); it is one row per site and group.
    """
    r = readings.withColumn("__g", F.trim("equipment_group"))
    lim = limits.select(F.col("site_name").alias("__s"), F.col("equipment_group").alias("__lg"), "p05", "p95")
    j = r.join(lim, (F.col("site_name") == F.col("__s")) & (F.col("__g") == F.col("__lg")))
    v = F.col("unit_value").cast("double")
    out = j.where(v.isNotNull() & ((v < F.col("p05")) | (v > F.col("p95"))))
    return out.select("reading_id", "site_name", "equipment_group", "equipment_code", as_date("record_time")
                      .alias("record_date"), "unit_value", F.col("p05").alias("low_limit"),
                      F.col("p95").alias("high_limit"),
                      F.when(v < F.col("p05"), F.lit("low")).otherwise(F.lit("high")).alias("side"))
