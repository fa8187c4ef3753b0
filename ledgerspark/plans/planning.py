"""Planned amounts in uploaded sheets: typed records from free text, and the comparison with the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.records import tag_reason

MONEY = "decimal(18,2)"


def header_month(header: Column) -> Column:
    """Last day of the month of a header written 'YYYY-MM-DD 00:00:00', NULL for any other header."""
    dated = header.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00:00$")
    return F.last_day(F.when(dated, F.left(header, F.lit(10)).try_cast("date")))


def plain_amount(text: Column) -> Column:
    """The number in a cell, in cents with halves away from zero; NULL unless it is digits, with '-' and decimals or not."""
    inner = F.trim(text)
    return F.when(inner.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), inner.try_cast(MONEY))


def sheet_records(clean: DataFrame) -> DataFrame:
    """One row per cell under a dated header: ``file, row_no, account, level, split_label, period_end, value, amount``.

    The labels are those of the cell's row, without surrounding spaces and NULL
    where the sheet lacks the column; ``amount`` is NULL for a cell without a number.
    """
    month, header = header_month(F.col("header")), F.col("header")
    labels = [F.trim(F.min(F.when(header == name, F.col("value")))).alias(out)
              for name, out in (("Account", "account"), ("Level", "level"), ("Split Label", "split_label"))]
    # a row holds one cell for each column of its sheet
    cells = F.collect_list(F.when(month.isNotNull(), F.struct(month.alias("period_end"), "value")))
    return (clean.groupBy("file", "row_no").agg(*labels, cells.alias("cells"))
            .select("file", "row_no", "account", "level", "split_label", F.inline("cells"))
            .withColumn("amount", plain_amount(F.col("value"))))


def planned_amounts(clean: DataFrame) -> DataFrame:
    """``account, period_end, planned`` over the dated columns of all cleaned sheets.

    Cells that hold no number are skipped; an account that is repeated, in one
    file or several, adds up.
    """
    return (sheet_records(clean).where("amount is not null")
            .groupBy("account", "period_end").agg(F.sum("amount").cast(MONEY).alias("planned")))


def check_records(clean: DataFrame, edges: DataFrame) -> DataFrame:
    """The records of :func:`sheet_records` that hold a value, with the ``reason`` to refuse one, NULL if there is none.

    In this order: 'bad_amount' (no number), 'unknown_account' (no child code in
    the hierarchy's ``edges``) and 'repeated' (another record of the file has the
    same labels and month; all of them are marked).
    """
    records = sheet_records(clean).where(F.trim("value") != "")
    known = edges.select(F.col("child_code").alias("known")).where("known is not null").distinct()
    alike = F.count(F.lit(1)).over(Window.partitionBy("file", "account", "level", "split_label", "period_end"))
    checked = records.withColumn("alike", alike).join(known, F.col("account") == F.col("known"), "left")
    return tag_reason(checked, [("bad_amount", F.col("amount").isNull()), ("unknown_account", F.col("known").isNull()),
                                ("repeated", F.col("alike") > 1)]).drop("known", "alike")


def plan_against_actual(clean: DataFrame, balances: DataFrame) -> DataFrame:
    """Planned amounts and ledger activity per account and month, for the months with any plan.

    ``balances`` is the latest balance per company, account and month end; the
    activity of all companies adds up.  A missing side is NULL and counts 0 in
    ``variance``, actual less planned.
    """
    plan = planned_amounts(clean).withColumn("actual", F.lit(None).cast(MONEY))
    actual = (balances.where("period_end is not null")
              .groupBy("account", F.last_day("period_end").alias("period_end"))
              .agg(F.lit(None).cast(MONEY).alias("planned"), F.sum("net_change").cast(MONEY).alias("actual")))
    months = planned_amounts(clean).select("period_end").distinct()
    both = (plan.unionByName(actual).groupBy("account", "period_end")
            .agg(F.sum("planned").cast(MONEY).alias("planned"), F.sum("actual").cast(MONEY).alias("actual")))
    difference = F.coalesce("actual", F.lit(0)) - F.coalesce("planned", F.lit(0))
    return (both.join(months, "period_end", "left_semi")
            .select("account", "period_end", "planned", "actual", difference.cast(MONEY).alias("variance")))
