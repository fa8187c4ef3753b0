"""Data-quality checks against brute-force versions on rows built here."""

import datetime as dt
import itertools
import random
from decimal import Decimal

from ledgerspark.plans import quality as q
from ledgerspark.sources.tables import SCHEMAS


def test_bucket_config_issues_match_pairwise_count(spark):
    rng = random.Random(5)
    rows = []
    for co in ["11.01-A", "11_01-A", "12.01-B"]:
        for t in (1, 2):
            for _ in range(rng.randint(1, 6)):
                lo = rng.randint(-50, 30)
                rows.append((rng.randint(1, 4), t, co, "L", "d", "i", lo, lo + rng.randint(0, 25), "x", "y"))
    rows.append(rows[0])
    schema = ", ".join(f"{c} {t}" for c, t in SCHEMAS["aging_bucket"].items())
    got = {(r.company, r.bucket_type): (r.overlaps, r.gaps, r.repeats, r.shared_ids)
           for r in q.bucket_config_issues(spark.createDataFrame(rows, schema)).collect()}
    want = {}
    groups = {}
    for r in rows:
        groups.setdefault((r[2].replace("_", "."), r[1]), []).append(r)
    for key, rs in groups.items():
        d = sorted(set(rs))
        overlaps = sum(1 for a, b in itertools.combinations(d, 2) if a[6] <= b[7] and b[6] <= a[7])
        lo, hi = min(r[6] for r in d), max(r[7] for r in d)
        gaps = sum(1 for v in range(lo, hi + 1) if not any(r[6] <= v <= r[7] for r in d))
        ids = {}
        for r in d:
            ids[r[0]] = ids.get(r[0], 0) + 1
        res = (overlaps, gaps, len(rs) - len(d), sum(1 for n in ids.values() if n > 1))
        if any(res):
            want[key] = res
    assert got == want


def test_quarantine_repeats_and_partition(spark):
    base = (1, "North", "Gas to CHP", "E1", "Daily Total", None, dt.datetime(2026, 1, 1), Decimal("5.00"),
            dt.datetime(2026, 1, 2))
    rows = [base, base, base,
            (2, "North", " Gas to CHP", "E1", "Daily Total", None, dt.datetime(2026, 1, 1), Decimal("1.00"),
             dt.datetime(2026, 1, 2)),
            (3, "North", "Gas to CHP", None, "Daily Total", None, dt.datetime(2026, 1, 1), None,
             dt.datetime(2026, 1, 2)),
            (4, "North", "Gas to CHP", "E2", "Daily Total", None, dt.datetime(2026, 1, 1), Decimal("-1.00"),
             dt.datetime(2026, 1, 2))]
    schema = ", ".join(f"{c} {t}" for c, t in SCHEMAS["equipment_reading"].items())
    tagged = q.tag_readings(spark.createDataFrame(rows, schema))
    got = sorted((r.reading_id, r.reason or "") for r in tagged.collect())
    assert got == [(1, ""), (1, "repeat"), (1, "repeat"), (2, "untrimmed_group"), (3, "null_value"),
                   (4, "negative_value")]
