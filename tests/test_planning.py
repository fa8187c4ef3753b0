"""Typed values from the free text of planning sheets, and the comparison with actual amounts."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerspark.jobs.planning import planning_upload
from ledgerspark.plans import planning as pl


def test_headers_and_amounts_in_free_text(spark):
    months = {"2026-02-01 00:00:00": dt.date(2026, 2, 28), "2024-02-29 00:00:00": dt.date(2024, 2, 29),
              "2026-02-30 00:00:00": None, "2026-02-01": None, "2026-02-01 00:00:01": None, " 2026-02-01 00:00:00": None, "Level": None}
    amounts = {"5": "5.00", " -1.005 ": "-1.01", "1.0049999999999999999999": "1.00", "007.5": "7.50", "1,000": None, "+5": None,
               "5.": None, ".5": None, "1e3": None, "n/a": None, "": None, "99999999999999999999": None}
    texts = spark.createDataFrame([(t,) for t in [*months, *amounts]], "t string")
    for r in texts.select("t", pl.header_month(F.col("t")).alias("month"), pl.plain_amount(F.col("t")).alias("amount")).collect():
        assert r.month == months.get(r.t)
        assert (None if r.amount is None else str(r.amount)) == amounts.get(r.t)


def test_plan_against_actual(spark):
    jan, feb = "2026-01-31 00:00:00", "2026-02-01 00:00:00"
    rows = [("a", 5, {"Account": " 100 ", jan: "10", feb: "n/a"}), ("a", 6, {"Account": "100", jan: "2.5", "Comments": "7"}),
            ("b", 5, {"Account": "200", jan: None, feb: "1"})]
    clean = spark.createDataFrame([(f, "RU", n, h, v) for f, n, cells in rows for h, v in cells.items()],
                                  "file string, sheet string, row_no int, header string, value string")
    actual = spark.createDataFrame(
        [("A", "100", dt.date(2026, 1, 31), 4), ("B", "100", dt.date(2026, 1, 15), 5), ("A", "300", dt.date(2026, 2, 28), 6),
         ("A", "100", dt.date(2026, 3, 31), 7), ("A", "100", None, 8)], "company string, account string, period_end date, net_change int")
    found = pl.plan_against_actual(clean, actual.withColumn("net_change", F.col("net_change").cast("decimal(18,2)"))).collect()
    assert sorted((r.account, r.period_end.month, *(None if x is None else float(x) for x in r[2:])) for r in found) == [
        ("100", 1, 12.5, 9.0, -3.5), ("200", 2, 1.0, None, -1.0), ("300", 2, None, 6.0, 6.0)]


def test_refused_records_name_the_first_reason(spark):
    jan, late_jan = "2026-01-01 00:00:00", "2026-01-31 00:00:00"
    rows = [("a", 5, {"Account": "A1", "Level": " x ", jan: "1", late_jan: "?", "Comments": "c"}), ("a", 6, {"Account": "A1", jan: "2"}),
            ("a", 7, {"Account": "A9", jan: " 3"}), ("a", 8, {"Account": "A1", jan: "  "}), ("b", 5, {"Account": "A1", jan: "4"})]
    clean = spark.createDataFrame([(f, "RU", n, h, v) for f, n, cells in rows for h, v in cells.items()],
                                  "file string, sheet string, row_no int, header string, value string")
    edges = spark.createDataFrame([("A1",), (None,)], "child_code string")
    found = pl.check_records(clean, edges).select("file", "row_no", "value", "reason").collect()
    assert sorted((tuple(r) for r in found), key=str) == [
        ("a", 5, "1", "repeated"), ("a", 5, "?", "bad_amount"), ("a", 6, "2", None), ("a", 7, " 3", "unknown_account"), ("b", 5, "4", None)]


def test_every_record_lands_in_one_of_two_tables(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/upload"
    every = planning_upload(spark, sf001, out)
    ready, refused = spark.read.parquet(f"{out}/ready"), spark.read.parquet(f"{out}/refused")
    assert ready.count() == every.where("reason is null").count() > 0
    assert refused.count() == every.where("reason is not null").count() > 0
