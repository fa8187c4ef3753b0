"""Data-quality checks on the raw extracts.

Each check explains a way the reports can go wrong on dirty input: movements
without a header, contradictory open flags, two spellings of one company,
rows loaded twice, overlapping aging bands, duplicate invoices and bad
readings.  All are aggregates and anti-joins; none collects a group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.columns import SENTINEL_DATE, as_date, company_key
from ledgerspark.operators.materialize import materialize
from ledgerspark.operators.records import tag_reason
from ledgerspark.sources.tables import SCHEMAS, require

MONEY = "decimal(18,2)"


def _sentinel_ts() -> Column:
    return F.lit(SENTINEL_DATE).cast("timestamp_ntz")


def orphan_details(detail: DataFrame, entries: DataFrame) -> DataFrame:
    """Detail movements with no entry header of the same company spelling and entry number."""
    require(detail, SCHEMAS["ledger_detail"], "ledger_detail")
    h = entries.select(F.col("company").alias("__c"), F.col("entry_no").alias("__e")).distinct()
    return detail.join(h, (F.col("company") == F.col("__c")) & (F.col("entry_no") == F.col("__e")), "left_anti")


def _entry_balances(detail: DataFrame) -> DataFrame:
    return (detail.groupBy(F.col("company").alias("__c"), F.col("entry_no").alias("__e"))
            .agg(F.sum("amount").alias("__balance"),
                 F.sum(F.when(F.col("entry_type") == 1, F.col("amount"))).alias("__initial"),
                 F.sum(F.when(F.col("entry_type") == 2, F.col("amount"))).alias("__applied")))


def _with_balances(entries: DataFrame, detail: DataFrame) -> DataFrame:
    b = _entry_balances(detail)
    return entries.join(b, (F.col("company") == F.col("__c")) & (F.col("entry_no") == F.col("__e")), "left")


def open_flag_conflicts(entries: DataFrame, detail: DataFrame) -> DataFrame:
    """Entries whose open flag, closing date and movement balance disagree (first issue wins)."""
    require(entries, SCHEMAS["ledger_entry"], "ledger_entry")
    e = entries.select("company", "entry_no", "is_open", "closed_at", "posting_date").distinct()
    j = _with_balances(e, detail)
    bal = F.coalesce(F.col("__balance"), F.lit(0))
    s = _sentinel_ts()
    closed, is_open = F.col("closed_at"), F.col("is_open")
    issue = (F.when(closed.isNull(), F.lit("null_close"))
             .when((is_open == 1) & (closed != s), F.lit("open_with_close"))
             .when((is_open == 0) & (closed == s), F.lit("closed_without_close"))
             .when((closed != s) & (closed < F.col("posting_date")), F.lit("closed_before_posting"))
             .when((is_open == 1) & (bal == 0), F.lit("open_zero_balance"))
             .when((is_open == 0) & (bal != 0), F.lit("closed_with_balance")))
    return (j.select("company", "entry_no", "is_open", "closed_at", "posting_date",
                     bal.cast(MONEY).alias("balance"), issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def company_spelling_variants(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table and raw company value, beside the '.' spelling."""
    parts = [df.groupBy("company").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "company", company_key("company").alias("normalised"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _loaded_again(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key more than one row has (NULLs equal), found from the key columns alone."""
    again = df.groupBy(*keys).count().where("count > 1").select(*[F.col(k).alias(f"__{k}") for k in keys])
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    return df.join(again, same, "left_semi")


def duplicate_rows(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Keys loaded more than once: how many rows, and whether they are identical (NULLs equal)."""
    return (_loaded_again(df, ["company", key]).groupBy("company", F.col(key).alias("key_no"))
            .agg(F.count(F.lit(1)).alias("copies"),
                 (F.count_distinct(F.struct(*df.columns)) == 1).alias("identical"))
            .select(F.lit(table_name).alias("table_name"), "company", "key_no", "copies", "identical"))


def bucket_config_issues(buckets: DataFrame) -> DataFrame:
    """Overlapping bands, uncovered days, repeated rows and shared ids per company and bucket type.

    Counted with sweeps over each configuration's bands in start order (a
    running count of band ends, a running maximum of band ends), never by
    pairing bands.
    """
    keys = [company_key("company").alias("company"), "bucket_type"]
    b = buckets.select(*keys, "bucket_id", "short_label", "due_label", "invoice_label", "from_days", "to_days",
                       "due_direction", "invoice_direction")
    g = ["company", "bucket_type"]
    totals = b.groupBy(*g).agg(F.count(F.lit(1)).alias("__rows"))
    d = b.distinct()
    # Overlapping pairs: for each band, the bands before it in start order
    # minus those that ended before it starts.
    order = Window.partitionBy(*g).orderBy("from_days", "to_days", "bucket_id", "short_label", "due_label",
                                           "invoice_label", "due_direction", "invoice_direction")
    events = d.select(*g, F.col("from_days").cast("bigint").alias("pos"), F.lit(1).alias("kind"),
                      F.lit(0).alias("is_end")).unionByName(
        d.select(*g, F.col("to_days").cast("bigint").alias("pos"), F.lit(0).alias("kind"), F.lit(1).alias("is_end")))
    # At equal positions ends sort first only when strictly before: an end at
    # p closes before a start at p + 1, so starts come first at equal p.
    ew = Window.partitionBy(*g).orderBy(F.col("pos"), F.col("kind").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ended = (events.withColumn("__ended", F.sum("is_end").over(ew))
             .where(F.col("kind") == 1)
             .groupBy(*g).agg(F.sum("__ended").alias("__ended")))
    ranked = d.withColumn("__rank", F.row_number().over(order) - 1)
    prev_max = F.max("to_days").over(order.rowsBetween(Window.unboundedPreceding, -1))
    cover = ranked.withColumn("__prev", prev_max).withColumn(
        "__new", F.greatest(F.lit(0), F.col("to_days").cast("bigint")
                            - F.greatest(F.col("from_days").cast("bigint"),
                                         F.coalesce(F.col("__prev").cast("bigint") + 1, F.col("from_days").cast("bigint")))
                            + 1))
    per = cover.groupBy(*g).agg(
        F.count(F.lit(1)).alias("__distinct"), F.sum("__rank").alias("__before"),
        F.sum("__new").alias("__covered"),
        (F.max("to_days").cast("bigint") - F.min("from_days").cast("bigint") + 1).alias("__span"))
    ids = (d.groupBy(*g, "bucket_id").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
           .groupBy(*g).agg(F.count(F.lit(1)).alias("shared_ids")))
    out = (per.join(totals, g).join(ended, g, "left").join(ids, g, "left")
           .select(*g,
                   (F.col("__before") - F.coalesce(F.col("__ended"), F.lit(0))).cast("bigint").alias("overlaps"),
                   (F.col("__span") - F.col("__covered")).cast("bigint").alias("gaps"),
                   (F.col("__rows") - F.col("__distinct")).cast("bigint").alias("repeats"),
                   F.coalesce(F.col("shared_ids"), F.lit(0)).cast("bigint").alias("shared_ids")))
    return out.where((F.col("overlaps") != 0) | (F.col("gaps") != 0) | (F.col("repeats") != 0)
                     | (F.col("shared_ids") != 0))


def sales_invoice_conflicts(invoices: DataFrame) -> DataFrame:
    """Invoice numbers stored more than once per company, with their distinct due dates and currencies."""
    return (invoices.groupBy(company_key("company").alias("company"), "invoice_no")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(as_date("due_date")).alias("due_dates"),
                 F.count_distinct("currency").alias("currencies"))
            .where(F.col("rows") >= 2))


def purchase_orphans(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines without a header and headers without lines (exact company and invoice text)."""
    hk = headers.select(F.col("company").alias("__c"), F.col("invoice_no").alias("__i")).distinct()
    lk = lines.select(F.col("company").alias("__c"), F.col("invoice_no").alias("__i")).distinct()
    line_side = (lines.join(hk, (F.col("company") == F.col("__c")) & (F.col("invoice_no") == F.col("__i")), "left_anti")
                 .groupBy("company", "invoice_no")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(MONEY).alias("amount"))
                 .select(F.lit("line").alias("side"), "company", "invoice_no", "lines", "amount"))
    header_side = (headers.select("company", "invoice_no").distinct()
                   .join(lk, (F.col("company") == F.col("__c")) & (F.col("invoice_no") == F.col("__i")), "left_anti")
                   .select(F.lit("header").alias("side"), "company", "invoice_no", F.lit(0).cast("bigint").alias("lines"),
                           F.lit(None).cast(MONEY).alias("amount")))
    return line_side.unionByName(header_side)


def purchase_line_repeats(lines: DataFrame) -> DataFrame:
    """Lines loaded more than once and the spend the extra copies add."""
    keys = ["company", "invoice_no", "line_no"]
    g = _loaded_again(lines, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"), F.count("amount").alias("__n"),
        F.min("amount").alias("__lo"), F.max("amount").alias("__hi"),
        (F.count_distinct(F.struct(*lines.columns)) == 1).alias("identical"))
    same = (F.col("__n") == F.col("copies")) & (F.col("__lo") == F.col("__hi"))
    extra = F.when(same, (F.col("copies") - 1) * F.col("__lo")).cast(MONEY)
    return g.select(*keys, "copies", extra.alias("extra_amount"), "identical")


QUARANTINE_REASONS = ["null_value", "null_equipment", "untrimmed_group", "negative_value", "repeat"]


def tag_readings(readings: DataFrame) -> DataFrame:
    """Every reading with ``reason`` for quarantine, or NULL when clean.

    Of k identical readings, one is kept and k - 1 are repeats.  The kept one
    is the copy with the lowest row id: ids are unique, so matching each
    group's lowest id back is a join on a unique key and never gathers a
    large group of copies into one task.
    """
    cols = readings.columns
    tagged = materialize(readings.withColumn("__id", F.monotonically_increasing_id()))
    firsts = tagged.groupBy(*cols).agg(F.min("__id").alias("__first")).select("__first")
    j = tagged.join(firsts, F.col("__id") == F.col("__first"), "left")
    v, g = F.col("unit_value"), F.col("equipment_group")
    checks = [("null_value", v.isNull()), ("null_equipment", F.col("equipment_code").isNull()),
              ("untrimmed_group", g != F.trim(g)), ("negative_value", v < 0),
              ("repeat", F.col("__first").isNull())]
    return tag_reason(j, checks).select(*cols, "reason")


def entry_header_check(entries: DataFrame, detail: DataFrame) -> DataFrame:
    """Closed entries whose closing amount differs from the applications their movements record."""
    e = (entries.where(F.col("is_open") == 0)
         .select("company", "entry_no", "closed_by_amount").distinct())
    j = _with_balances(e, detail)
    initial = F.coalesce(F.col("__initial"), F.lit(0)).cast(MONEY)
    applied = F.coalesce(F.col("__applied"), F.lit(0)).cast(MONEY)
    gap = (F.col("closed_by_amount") - applied).cast(MONEY)
    return (j.select("company", "entry_no", initial.alias("initial"), applied.alias("applied"), "closed_by_amount",
                     gap.alias("gap"))
            .where(F.col("gap") != 0))
