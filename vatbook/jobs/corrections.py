"""Corrections that newer uploads and customer records call for in vouchers already posted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatbook.books import Books
from vatbook.config import K
from vatbook.functions.periods import valid_month
from vatbook.jobs.masters import customer_alias_intervals
from vatbook.operators import ledgers, matching

AMOUNTS = ("gross", "net", "tax", "invoice_count")
CORRECTION_COLUMNS = ("request_id", *K, "party_name", "reason",
                      *(f"{side}_{c}" for c in ("code", *AMOUNTS) for side in ("then", "now")))


def changed_lines(lines: DataFrame) -> DataFrame:
    """Customer lines that differ between then and now, with the reason.

    `lines` holds request_id, K, party_name, AMOUNTS, customer_code and is_then.
    """
    sides = [F.max(F.when(F.col("is_then") == is_then, F.struct(F.col("customer_code").alias("code"), *AMOUNTS))).alias(side)
             for side, is_then in (("then", True), ("now", False))]
    pairs = lines.groupBy("request_id", *K, "party_name").agg(*sides)
    differs = lambda c: ~F.col(f"then.{c}").eqNullSafe(F.col(f"now.{c}"))
    amount = differs(AMOUNTS[0])
    for c in AMOUNTS[1:]:
        amount = amount | differs(c)
    reason = (F.when(F.col("then").isNull(), F.lit("added")).when(F.col("now").isNull(), F.lit("removed"))
              .when(amount, F.lit("amount")).when(differs("code"), F.lit("code")))
    return (pairs.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("request_id", *K, "party_name", "reason",
                    *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("code", *AMOUNTS) for side in ("then", "now")]))


def voucher_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Customer lines of closed periods that differ now from when their close was requested.

    Each period's governing request fixes its time. The lines of then come from
    the uploads and customer records known at that time, those of now from all.
    Sheets are only computed twice for periods with an upload after their
    request; all lines of all requests are resolved in one join.
    """
    books = Books(spark, base)
    requests = books.table("close_requests").filter(valid_month(F.col("month")))
    closes = requests.groupBy(*K).agg(F.max(F.struct("requested_at", "request_id")).alias("r")).select(*K, "r.*")
    uploads = books.sheet_rows.groupBy(*K).agg(F.max("loaded_at").alias("_newest"))
    closes = closes.join(uploads, list(K)).withColumn("_stale", F.col("_newest") > F.col("requested_at")).drop("_newest")
    known = (books.sheet_rows.join(closes.filter("_stale"), list(K)).filter(F.col("loaded_at") <= F.col("requested_at"))
             .select(*books.sheet_rows.columns))
    earlier = (ledgers.receivables_with_periods(Books(spark, base, sheet_rows=known).ledgers_with_periods)
               .join(closes, list(K)).withColumn("is_then", F.lit(True)))
    sides = F.when(F.col("_stale"), F.array(F.lit(False))).otherwise(F.array(F.lit(True), F.lit(False)))
    current = (ledgers.receivables_with_periods(books.ledgers_with_periods).join(closes, list(K))
               .withColumn("is_then", F.explode(sides)))
    lines = earlier.unionByName(current)
    # A period that could not be closed then has no voucher to correct.
    posted = F.max(F.col("_sentinel") & F.col("is_then")).over(Window.partitionBy(*K))
    lines = (lines.withColumn("_posted", posted).filter(~F.col("_sentinel") & F.col("_posted"))
             .select("request_id", *K, "party_name", *AMOUNTS, "is_then", F.when(F.col("is_then"), F.col("requested_at")).alias("at")))
    return changed_lines(matching.resolve_as_of(lines, customer_alias_intervals(books), "at")).select(*CORRECTION_COLUMNS)
