"""Reading outliers against a pandas brute force with the same limits; filled days and gas yield worked out by hand."""

import datetime as dt
from decimal import Decimal

from ledgers import table

from ledgerspark.plans import approximate as ap
from ledgerspark.plans import operations as op


def test_reading_outliers_match_limits(spark, sf001):
    readings = spark.read.parquet(f"{sf001}/equipment_reading.parquet")
    limits = ap.reading_quantiles(readings).toPandas()
    got = sorted((r.reading_id, r.side) for r in op.reading_outliers(readings, spark.createDataFrame(limits)).collect())
    r = readings.toPandas()
    r["g"] = r["equipment_group"].str.strip()
    m = r.merge(limits, left_on=["site_name", "g"], right_on=["site_name", "equipment_group"])
    v = m["unit_value"].astype(float)
    want = [(int(i), "low" if x < lo else "high") for i, x, lo, hi in zip(m["reading_id"], v, m["p05"], m["p95"])
            if x == x and (x < lo or x > hi)]
    assert got == sorted(want)


def _reading(group, at, value, code="E1", site="S"):
    return {"site_name": site, "equipment_group": group, "equipment_code": code, "metric_type": "Instant",
            "record_time": dt.datetime.fromisoformat(at), "unit_value": None if value is None else Decimal(value)}


def test_missing_days_lie_on_a_line_between_their_neighbours(spark):
    rows = [_reading("G ", "2026-01-01T05:00", 4), _reading("G", "2026-01-01", 6), _reading("G", "2026-01-03", None),
            _reading("G", "2026-01-05", 2), _reading("G", "2026-01-06", None), _reading("G", "2026-01-01", 1, code=None),
            _reading("H", "2026-01-09", 3)]
    found = op.filled_days(op.daily_equipment_totals(table(spark, "equipment_reading", rows))).collect()
    assert sorted((r.equipment_group, r.record_date.day, r.value, r.gap_days) for r in found) == [
        ("G", 1, 10.0, 0), ("G", 2, 8.0, 3), ("G", 3, 6.0, 3), ("G", 4, 4.0, 3), ("G", 5, 2.0, 0), ("H", 9, 3.0, 0)]


def test_gas_yield_of_weeks_with_missing_sides(spark):
    rows = [_reading("Feedstock Reception Solid", "2026-01-05", 10), _reading("Gas to CHP ", "2026-01-11T23:00", 30),
            _reading("Gas to Flare", "2026-01-06", 10), _reading("gas to flare", "2026-01-06", 99),
            _reading("Gas to CHP", "2026-01-12", 5), _reading("Gas to Flare", "2026-01-19", None),
            _reading("Feedstock Reception FOG", "2026-01-26", 0), _reading("Gas to Flare", "2026-01-27", 0)]
    found = op.gas_yield(table(spark, "equipment_reading", rows)).collect()
    assert sorted((r.week_start.day, *(None if v is None else float(v) for v in r[2:])) for r in found) == [
        (5, 10.0, 30.0, 10.0, 40.0, 4.0, 0.25), (12, None, 5.0, None, 5.0, None, 0.0),
        (19, None, None, None, None, None, None), (26, 0.0, None, 0.0, 0.0, 0.0, 0.0)]
