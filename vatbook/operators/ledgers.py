"""Ledgers: receivables and payables per counterparty and period, and their reports.

Sums are partial (map-side) then final hash aggregates keyed by
(K, party_name), so a counterparty that fills a large share of all rows is
pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vatbook.config import K, SALES_SECTIONS
from vatbook.functions.amounts import MONEY_SUM, money_sum, money_text, zero_money
from vatbook.operators.invoices import is_kept

LEDGER_COLUMNS = (*K, "party_name", "gross", "net", "tax", "invoice_count")


def ledger(details: DataFrame, sections) -> DataFrame:
    """Per period and exact counterparty name: gross, net, tax and truncated invoice count.

    Only periods whose every present section has a header take part.
    """
    rows = details.filter(F.col("period_ok") & F.col("section").isin(*sections))
    return (rows.groupBy(*K, "party_name")
            .agg(money_sum(F.col("gross")).alias("gross"),
                 money_sum(F.col("net")).alias("net"),
                 money_sum(F.col("tax")).alias("tax"),
                 F.coalesce(F.sum("invoice_count"), F.lit(0)).cast("long").alias("invoice_count")))


def ledgers_with_periods(data: DataFrame) -> DataFrame:
    """Both ledgers (side 'receivable' or 'payable') plus one sentinel row (_sentinel true,
    null side and name) per closable period, from one pass over the sheets' data rows.

    These include each sheet's last row, which stands for its period, so
    consumers that need every closable period and its ledgers read the sheet
    rows once.
    """
    parsed = data.filter(F.col("period_ok")).withColumn("_kept", is_kept())
    side = F.when(F.col("section") == "input", F.lit("payable")).otherwise(F.lit("receivable"))
    items = F.array(
        F.when(F.col("_kept"), F.struct(F.lit(False).alias("_sentinel"), side.alias("side"), F.col("party_name"),
                                        F.col("gross"), F.col("net"), F.col("tax"), F.col("invoice_count"))),
        F.when(F.col("_period_row"), F.struct(F.lit(True).alias("_sentinel"), F.lit(None).cast("string").alias("side"),
                                              F.lit(None).cast("string").alias("party_name"),
                                              *[F.lit(None).cast("decimal(18,2)").alias(c)
                                                for c in ("gross", "net", "tax", "invoice_count")])))
    flat = parsed.select(*K, F.inline(F.filter(items, lambda x: x.isNotNull())))
    return (flat.groupBy(*K, "_sentinel", "side", "party_name")
            .agg(money_sum(F.col("gross")).alias("gross"), money_sum(F.col("net")).alias("net"),
                 money_sum(F.col("tax")).alias("tax"),
                 F.coalesce(F.sum("invoice_count"), F.lit(0)).cast("long").alias("invoice_count")))


def receivables_with_periods(both: DataFrame) -> DataFrame:
    """Of ledgers_with_periods, the receivables and the sentinel rows."""
    return both.filter(F.col("_sentinel") | (F.col("side") == "receivable")).drop("side")


def totals_from_single_pass(both: DataFrame) -> DataFrame:
    """ledger_totals from ledgers_with_periods: one row per closable period and side."""
    def side_aggs(name):
        on = ~F.col("_sentinel") & (F.col("side") == name)
        return [F.count_if(on).alias(f"{name}_parties"),
                *[money_sum(F.when(on, F.col(c))).alias(f"{name}_{c}") for c in ("gross", "net", "tax")]]
    per_period = both.groupBy(*K).agg(*side_aggs("receivable"), *side_aggs("payable"))
    items = F.array(*[F.struct(F.lit(name).alias("side"), F.col(f"{name}_parties").alias("parties"),
                               *[F.col(f"{name}_{c}").alias(c) for c in ("gross", "net", "tax")])
                      for name in ("receivable", "payable")])
    return per_period.select(*K, F.inline(items)).select(
        *K, "side", F.col("parties").cast("long").alias("parties"), "gross", "net", "tax")


def receivables(details: DataFrame) -> DataFrame:
    """Issued invoices (special plus ordinary) by exact counterparty name per period."""
    return ledger(details, SALES_SECTIONS)


def payables(details: DataFrame) -> DataFrame:
    """Received input invoices by exact supplier name per period."""
    return ledger(details, ("input",))


def both_sides(receivable: DataFrame, payable: DataFrame) -> DataFrame:
    return (receivable.withColumn("side", F.lit("receivable"))
            .unionByName(payable.withColumn("side", F.lit("payable"))))


def ranked(ledger_rows: DataFrame, partition=("side",)) -> DataFrame:
    """Rank within (K, side) by gross descending, then name ascending by code points."""
    w = Window.partitionBy(*K, *partition).orderBy(F.desc("gross"), F.asc("party_name"))
    return ledger_rows.withColumn("rank", F.row_number().over(w))


def ledger_totals(receivable: DataFrame, payable: DataFrame, ok_periods: DataFrame) -> DataFrame:
    """Per closable period and side: counterparties and summed gross, net and tax."""
    sums = (both_sides(receivable, payable).groupBy(*K, "side")
            .agg(F.count("*").alias("parties"), money_sum(F.col("gross")).alias("gross"),
                 money_sum(F.col("net")).alias("net"), money_sum(F.col("tax")).alias("tax")))
    sides = ok_periods.select(*K, F.explode(F.array(F.lit("receivable"), F.lit("payable"))).alias("side"))
    z = zero_money()
    return (sides.join(sums, [*K, "side"], "left")
            .select(*K, "side", F.coalesce("parties", F.lit(0)).cast("long").alias("parties"),
                    *[F.coalesce(F.col(c), z).cast(MONEY_SUM).alias(c) for c in ("gross", "net", "tax")]))


def ledger_display(totals: DataFrame) -> DataFrame:
    """Ledger totals as printed: thousands separators and two decimals."""
    return totals.select(*K, "side", "parties", money_text(F.col("net")).alias("net_text"),
                         money_text(F.col("tax")).alias("tax_text"))
