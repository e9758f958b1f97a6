"""Jobs over the receivable vouchers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatbook.books import Books
from vatbook.config import K, SALES_SECTIONS
from vatbook.functions.amounts import MONEY_SUM
from vatbook.operators import vouchers


def posting_voucher_lines(spark: SparkSession, base: str) -> DataFrame:
    """Posting voucher of each closable period: debits per customer, then two credits."""
    return Books(spark, base).posting.select(*vouchers.LINE_COLUMNS)


def draft_voucher_lines(spark: SparkSession, base: str) -> DataFrame:
    """Draft voucher of each closable period."""
    return Books(spark, base).draft.select(*vouchers.DRAFT_COLUMNS)


def voucher_control_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per period: voucher lines, total debits and credits, difference and balance."""
    return vouchers.control_totals(Books(spark, base).posting)


def unbalanced_vouchers(spark: SparkSession, base: str) -> DataFrame:
    """Receivable invoice rows whose gross is not net plus tax, in unbalanced periods."""
    b = Books(spark, base)
    unbalanced = vouchers.control_totals(b.posting).filter(~F.col("balanced")).select(*K)
    z = F.lit(0)
    gap = (F.coalesce("gross", z) - F.coalesce("net", z) - F.coalesce("tax", z)).cast(MONEY_SUM)
    rows = (b.details.filter(F.col("period_ok") & F.col("section").isin(*SALES_SECTIONS))
            .withColumn("gap", gap).filter(F.col("gap") != 0))
    return (rows.join(unbalanced, list(K), "left_semi")
            .select(*K, "row_no", "section", "party_name", "gross", "net", "tax", "gap"))


def voucher_preview(spark: SparkSession, base: str) -> DataFrame:
    """First five and last three lines of each draft voucher, memo cut to ten characters."""
    return vouchers.preview(Books(spark, base).draft)



def _voucher_sql(select: str) -> str:
    from vatbook.jobs.ledgers import LEDGERS_SQL

    return LEDGERS_SQL.rstrip() + select


# DuckDB SQL restating the posting voucher and its control totals.
POSTING_VOUCHER_LINES_SQL = _voucher_sql("""
SELECT * FROM posting
""")

VOUCHER_CONTROL_TOTALS_SQL = _voucher_sql("""
SELECT book_id, year, month, count(*) AS lines,
       CAST(sum(coalesce(debit, 0)) AS DECIMAL(28,2)) AS debit_total,
       CAST(sum(coalesce(credit, 0)) AS DECIMAL(28,2)) AS credit_total,
       CAST(sum(coalesce(debit, 0)) - sum(coalesce(credit, 0)) AS DECIMAL(28,2)) AS difference,
       sum(coalesce(debit, 0)) = sum(coalesce(credit, 0)) AS balanced
FROM posting GROUP BY ALL
""")

DRAFT_VOUCHER_LINES_SQL = _voucher_sql("""
SELECT book_id, year, month, line_no, account, customer_code,
       CASE WHEN account = '122' THEN party_name END AS customer_name, memo,
       coalesce(debit, 0)::DECIMAL(28,2) AS debit, coalesce(credit, 0)::DECIMAL(28,2) AS credit,
       CASE WHEN account = '122' THEN counter_account END AS counter_account, CAST(1 AS BIGINT) AS attachments
FROM posting
""")

VOUCHER_PREVIEW_SQL = _voucher_sql("""
SELECT book_id, year, month, line_no, account, substr(memo, 1, 10) AS memo_short,
       coalesce(debit, 0)::DECIMAL(28,2) AS debit, coalesce(credit, 0)::DECIMAL(28,2) AS credit
FROM (SELECT *, count(*) OVER (PARTITION BY book_id, year, month) AS lines FROM posting)
WHERE line_no <= 5 OR line_no > lines - 3
""")

UNBALANCED_VOUCHERS_SQL = _voucher_sql("""
, unbalanced AS (
  SELECT book_id, year, month FROM posting GROUP BY ALL
  HAVING sum(coalesce(debit, 0)) <> sum(coalesce(credit, 0))
)
SELECT d.book_id, d.year, d.month, d.row_no, d.section, d.party_name, d.gross, d.net, d.tax,
       CAST(coalesce(d.gross, 0) - coalesce(d.net, 0) - coalesce(d.tax, 0) AS DECIMAL(28,2)) AS gap
FROM details d JOIN unbalanced USING (book_id, year, month) JOIN ok_periods USING (book_id, year, month)
WHERE d.section IN ('special', 'ordinary')
  AND coalesce(d.gross, 0) <> coalesce(d.net, 0) + coalesce(d.tax, 0)
""")
