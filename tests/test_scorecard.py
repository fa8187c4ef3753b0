"""The weekly scorecard against values worked out by hand."""

import datetime as dt

from ledgerspark.plans.operations import weekly_scorecard

AS_OF = dt.date(2026, 10, 15)  # a Thursday


def test_null_equipment_relabelled_group_and_subtotal(spark):
    gas, site = "Gas to CHP", "S"
    rows = [(site, gas, "E1", "Daily Total", dt.datetime(2026, month, day, 6), value)
            for month, day, value in [(10, 11, 10), (10, 12, 20), (10, 5, 7), (9, 30, 5)]]
    rows += [(site, gas, None, "Daily Total", dt.datetime(2026, 10, 12), 100),
             (site, "Digester VFA", "E2", "VFA_TIC", dt.datetime(2026, 10, 12), 3)]
    readings = spark.createDataFrame(rows, "site_name string, equipment_group string, equipment_code string, "
                                           "metric_type string, record_time timestamp_ntz, unit_value int")
    readings = readings.withColumn("unit_value", readings.unit_value.cast("decimal(18,2)"))
    card = {(r.equipment_group, r.equipment_code): r for r in weekly_scorecard(readings, AS_OF, [site]).collect()}
    assert set(card) == {(gas, "E1"), (gas, None), ("VFA/TIC", "E2"), (f"Total {gas}", None)}
    # readings on 2 days of this week, 3 of this month and 4 in all; the subtotal adds up two rows' day counts
    for key, days in (((gas, "E1"), 1), ((f"Total {gas}", None), 2)):
        r = card[key]
        assert (r.sunday, r.monday, r.tuesday, r.wtd, r.w1_total, r.w2_total, r.mtd) == (10, 20, None, 30, 17, 5, 37)
        found = (r.wtd_avg, r.vs_prior_week, r.w1_avg, r.w2_avg, r.mtd_avg, r.run_rate, r.trailing_avg)
        wanted = (15 / days, 15 / 3.5, 17 / 7, 5 / 7, 37 / 3 / days, 37, 10.5 / days)
        assert all(abs(a - b) < 1e-6 for a, b in zip(found, wanted, strict=True))
    # a missing equipment matches no reading, and no reading has the new label as its group
    for key in ((gas, None), ("VFA/TIC", "E2")):
        assert card[key].monday is None and card[key].wtd is None and card[key].trailing_avg is None
