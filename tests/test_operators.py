"""Operators against brute-force versions on small frames built here."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerspark.functions.columns import code_before, company_key, safe_ratio
from ledgerspark.operators.joins import band_join, disjoint_bands
from ledgerspark.operators.periods import expand_month_ends, month_end_periods
from ledgerspark.operators.windows import sequence_key

S = dt.date(1753, 1, 1)


def _brute_periods(start, last):
    out, d = [], start
    while d <= last:
        nxt = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        out.append(min(nxt - dt.timedelta(days=1), last))
        d = nxt
    return [p for p in out if p >= start]


def test_month_end_periods_last_is_partial(spark):
    got = [r.period_end for r in month_end_periods(spark, dt.date(2020, 1, 1), dt.date(2020, 3, 14)).collect()]
    assert got == [dt.date(2020, 1, 31), dt.date(2020, 2, 29), dt.date(2020, 3, 14)]


def test_expand_matches_cross_join(spark):
    rng = random.Random(7)
    start, last = dt.date(2019, 1, 1), dt.date(2020, 6, 14)
    rows = []
    for i in range(300):
        a = dt.date(2018, 6, 1) + dt.timedelta(days=rng.randint(0, 800))
        b = a + dt.timedelta(days=rng.randint(-40, 400))
        kind = rng.random()
        if kind < 0.1:
            b = S
        elif kind < 0.15:
            b = None
        elif kind < 0.18:
            a = None
        rows.append((i, a, b))
    # Edge rows: closed on a month end, posted on the last period, closed before posted.
    rows += [(1000, dt.date(2019, 1, 31), dt.date(2019, 1, 31)), (1001, dt.date(2020, 6, 14), S),
             (1002, dt.date(2019, 5, 5), dt.date(2019, 5, 1))]
    df = spark.createDataFrame(rows, "id int, a date, b date")
    got = expand_month_ends(df, F.col("a"), F.col("b"), start=start, last_period=last,
                            open_ended=F.col("b") == F.lit(S))
    got_set = {(r.id, r.period_end) for r in got.collect()}
    want = set()
    for i, a, b in rows:
        for p in _brute_periods(start, last):
            if a is not None and b is not None and a <= p and (b >= p or b == S):
                want.add((i, p))
    assert got_set == want


def test_expand_exclusive_end(spark):
    df = spark.createDataFrame([(1, dt.date(2020, 1, 5), dt.date(2020, 2, 29))], "id int, a date, b date")
    got = expand_month_ends(df, F.col("a"), F.col("b"), start=dt.date(2020, 1, 1), last_period=dt.date(2020, 6, 1),
                            end_inclusive=False)
    assert [r.period_end for r in got.collect()] == [dt.date(2020, 1, 31)]


def test_sequence_key_equals_global_row_number(spark):
    rng = random.Random(3)
    rows = [(dt.date(2020, rng.randint(1, 3), 1), rng.choice(["A", "B", None]), rng.randint(0, 5000), i)
            for i in range(500)]
    df = spark.createDataFrame(rows, "pe date, company string, entry long, tie int")
    order = ["pe", "company", "entry", "tie"]
    got = sequence_key(df, order, groups=["pe", "company"], block_col="entry", block_size=700)
    w = Window.orderBy(*[F.col(c).asc_nulls_last() for c in order])
    want = df.withColumn("k", F.row_number().over(w))
    g = {(r.tie, r.summary_key) for r in got.collect()}
    assert g == {(r.tie, r.k) for r in want.collect()}


def test_band_join_bounds_and_misses(spark):
    df = spark.createDataFrame([("A", -31), ("A", -30), ("A", 0), ("A", 5), ("B", 1)], "co string, age int")
    bands = spark.createDataFrame([("A", 1, -30, -1), ("A", 2, -60, -31), ("A", 3, 0, 0), ("A", 4, 0, 10)],
                                  "bco string, id int, lo int, hi int")
    got = band_join(df, bands, F.col("co") == F.col("bco"), F.col("age"), F.col("lo"), F.col("hi"), "left")
    pairs = sorted((r.age, r.id) for r in got.collect())
    assert pairs == sorted([(-31, 2), (-30, 1), (0, 3), (0, 4), (5, 4), (1, None)])


def test_disjoint_bands_give_lowest_matching_id(spark):
    rng = random.Random(11)
    bands = []
    for co in ["A", "B"]:
        for i in range(8):
            lo = rng.randint(-100, 50)
            bands.append((co, rng.randint(1, 6), lo, lo + rng.randint(0, 60)))
    b = spark.createDataFrame(bands, "company string, bucket_id int, from_days int, to_days int")
    segs = disjoint_bands(b, ["company"], "from_days", "to_days", "bucket_id")
    probes = spark.createDataFrame([(co, v) for co in ["A", "B", "C"] for v in range(-110, 120)], "co string, v int")
    got = band_join(probes, segs.withColumnRenamed("company", "sco"), F.col("co") == F.col("sco"), F.col("v"),
                    F.col("seg_lo"), F.col("seg_hi"), "left")
    res = {(r.co, r.v): r.bucket_id for r in got.collect()}
    assert len(res) == got.count()
    for co in ["A", "B", "C"]:
        for v in range(-110, 120):
            ids = [i for c, i, lo, hi in bands if c == co and lo <= v <= hi]
            assert res[(co, v)] == (min(ids) if ids else None)


def test_scalar_helpers(spark):
    df = spark.createDataFrame([("11_01-X", "10 - Cash", 1, 0), (None, "Plain ", None, 2), ("a.b", None, 3, 4)],
                               "c string, n string, a int, b int")
    r = df.select(company_key("c").alias("k"), code_before("n").alias("code"), safe_ratio("a", "b").alias("q")).collect()
    assert [x.k for x in r] == ["11.01-X", None, "a.b"]
    assert [x.code for x in r] == ["10", "Plain", None]
    assert [x.q for x in r] == [0.0, None, 0.75]


def test_records_operators(spark):
    from ledgerspark.operators.records import drop_unnamed, promote_header, split_rejects, take_until_null
    from ledgerspark.sources.tables import conform

    raw = spark.createDataFrame([("1", "x"), ("2", None)], "`NO.` string, `Customer Name` string")
    c = conform(raw, {"entry_no": ("NO.", "bigint"), "customer": ("Customer Name", "string")})
    assert [tuple(r) for r in c.collect()] == [(1, "x"), (2, None)]

    ok, bad = split_rejects(c, [("no_customer", F.col("customer").isNull()), ("big", F.col("entry_no") > 1)])
    assert [r.entry_no for r in ok.collect()] == [1]
    assert [(r.entry_no, r.reason) for r in bad.collect()] == [(2, "no_customer")]

    cells = spark.createDataFrame([("f", 4, 0, "Account"), ("f", 4, 1, "Unnamed: 1"), ("f", 4, 2, ""),
                                   ("f", 4, 3, "Level"), ("f", 5, 0, "x")], "file string, row_no int, col_no int, value string")
    heads = drop_unnamed(promote_header(cells, 4, ["file"]))
    assert sorted(r.header for r in heads.collect()) == ["Account", "Level"]

    rows = spark.createDataFrame([("f", 5, "a"), ("f", 6, None), ("f", 7, "b"), ("g", 5, "c")],
                                 "file string, row_no int, account string")
    kept = take_until_null(rows, ["file"], "row_no", "account")
    assert sorted((r.file, r.row_no) for r in kept.collect()) == [("f", 5), ("g", 5)]


def test_skew_safe_running_sums_split_one_hot_group(spark):
    from ledgerspark.operators.windows import skew_safe_running_sums

    rng = random.Random(5)
    # One group holds most rows, with ties on the leading order key.
    rows = [("hot", rng.randint(0, 20), i, rng.randint(-50, 50)) for i in range(3000)]
    rows += [("cold", 1, i, 1) for i in range(5)] + [(None, 1, 9000, 2)]
    df = spark.createDataFrame(rows, "g string, a int, b int, v int")
    got = {(r.g, r.b): r.rs for r in skew_safe_running_sums(df, ["g"], ["a", "b"], {"v": "rs"}, blocks=8).collect()}
    w = Window.partitionBy("g").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = {(r.g, r.b): r.rs for r in df.withColumn("rs", F.sum("v").over(w)).collect()}
    assert got == want
