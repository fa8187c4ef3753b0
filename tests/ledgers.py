"""Small customer ledgers for the tests; every entry and movement is made up."""

import datetime as dt
from decimal import Decimal

from ledgerspark.sources.tables import SCHEMAS

NEVER = dt.date(1753, 1, 1)


def day(text):
    return dt.datetime.fromisoformat(text) if isinstance(text, str) else dt.datetime.combine(text, dt.time()) if text else None


def table(spark, name, rows):
    """A table with the named columns filled and all others NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema) for r in rows],
                                 ", ".join(f"`{c}` {t}" for c, t in schema.items()))


def movement(no, entry, posted, amount, customer="C1", kind=1, company="1_A", loaded=None):
    return {"detail_no": no, "company": company, "entry_no": entry, "entry_type": kind, "customer_no": customer,
            "posting_date": day(posted), "amount_lcy": Decimal(amount), "loaded_at": day(loaded or posted)}


def entry(no, posted, due, closed=NEVER, customer="C1", company="1_A", positive=1, loaded="2026-01-01"):
    return {"entry_no": no, "company": company, "customer_no": customer, "posting_date": day(posted), "due_date": day(due),
            "closed_at": day(closed), "is_open": int(closed == NEVER), "positive": positive, "loaded_at": day(loaded)}
