"""Receivable vouchers: debit lines per customer, revenue and output-VAT credits.

Lines are built narrow (one row per line with the few varying values) and
projected to the 73 import fields only when exported. Line numbers are a
window per period over the ledger, which is already aggregated, so that
shuffle moves one row per counterparty and period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatbook.config import (ACCOUNT_OUTPUT_VAT, ACCOUNT_RECEIVABLE, ACCOUNT_REVENUE,
                            BOOKKEEPER, DEBIT_COUNTER_ACCOUNT, K, MEMO_OUTPUT_VAT,
                            MEMO_RECEIVABLE, MEMO_REVENUE, PREPARER, REVIEWER,
                            VOUCHER_FIELDS, VOUCHER_FLAG_FIELDS, VOUCHER_TYPE)
from vatbook.functions.amounts import MONEY_SUM, zero_money

LINE_COLUMNS = (*K, "line_no", "account", "party_name", "customer_code", "memo", "debit",
                "credit", "counter_account", "attachments")
DRAFT_COLUMNS = (*K, "line_no", "account", "customer_code", "customer_name", "memo", "debit",
                 "credit", "counter_account", "attachments")


def memo(label: str) -> Column:
    return F.concat(F.col("month").cast("string"), F.lit("月"), F.lit(label))


def posting_lines(resolved: DataFrame, ok_periods: DataFrame) -> DataFrame:
    """Posting voucher lines of each closable period.

    Lines 1..N debit account 122 per receivables row (gross descending, then
    name); line N+1 credits revenue with the summed net and N+2 output VAT with
    the summed tax. A period without receivables still gets both credits, 0.00.
    """
    sentinels = ok_periods.select(*K, F.lit(True).alias("_sentinel"),
                                  F.lit(None).cast("string").alias("party_name"),
                                  F.lit(None).cast("string").alias("customer_code"),
                                  *[F.lit(None).cast(MONEY_SUM).alias(c) for c in ("gross", "net", "tax")],
                                  F.lit(None).cast("long").alias("invoice_count"))
    rows = resolved.select(*K, F.lit(False).alias("_sentinel"), "party_name", "customer_code",
                           *[F.col(c).cast(MONEY_SUM).alias(c) for c in ("gross", "net", "tax")],
                           F.col("invoice_count").cast("long").alias("invoice_count"))
    return number_lines(rows.unionByName(sentinels))


def number_lines(rows: DataFrame) -> DataFrame:
    """Voucher lines from resolved ledger rows plus one sentinel row per closable period.

    rows: K, _sentinel, party_name, customer_code, gross, net, tax,
    invoice_count. The sentinel sorts after its period's ledger rows; one
    window pass numbers the lines and sums the period, and the sentinel emits
    the two credit lines, so the input is read once.
    """
    z = zero_money()
    order = Window.partitionBy(*K).orderBy("_sentinel", F.desc("gross"), F.asc("party_name"))
    whole = Window.partitionBy(*K)
    numbered = rows.select(
        "*", F.row_number().over(order).alias("_n"),
        F.coalesce(F.sum("net").over(whole), z).alias("_net"),
        F.coalesce(F.sum("tax").over(whole), z).alias("_tax"),
        F.coalesce(F.sum("invoice_count").over(whole), F.lit(0)).cast("long").alias("_att"))

    def line(k, account, party, code, label, debit, credit, counter, attachments):
        return F.struct(k.alias("line_no"), F.lit(account).alias("account"), party.alias("party_name"),
                        code.alias("customer_code"), memo(label).alias("memo"),
                        debit.cast(MONEY_SUM).alias("debit"), credit.cast(MONEY_SUM).alias("credit"),
                        F.lit(counter).alias("counter_account"), attachments.alias("attachments"))

    none_s, none_m = F.lit(None).cast("string"), F.lit(None).cast(MONEY_SUM)
    debit = line(F.col("_n").cast("int"), ACCOUNT_RECEIVABLE, F.col("party_name"), F.col("customer_code"),
                 MEMO_RECEIVABLE, F.col("gross"), none_m, DEBIT_COUNTER_ACCOUNT, F.col("invoice_count"))
    revenue = line(F.col("_n").cast("int"), ACCOUNT_REVENUE, none_s, none_s, MEMO_REVENUE, none_m,
                   F.col("_net"), ACCOUNT_RECEIVABLE, F.col("_att"))
    output_vat = line((F.col("_n") + 1).cast("int"), ACCOUNT_OUTPUT_VAT, none_s, none_s, MEMO_OUTPUT_VAT,
                      none_m, F.col("_tax"), ACCOUNT_RECEIVABLE, F.col("_att"))
    items = F.when(F.col("_sentinel"), F.array(revenue, output_vat)).otherwise(F.array(debit))
    return numbered.select(*K, F.inline(items)).select(*LINE_COLUMNS)


def draft_lines(posting: DataFrame) -> DataFrame:
    """Draft variant: one attachment per line, zeros kept, customer name on debits,
    no counter account on credits."""
    is_debit = F.col("account") == ACCOUNT_RECEIVABLE
    z = zero_money()
    return posting.select(
        *K, "line_no", "account", "customer_code",
        F.when(is_debit, F.col("party_name")).alias("customer_name"), "memo",
        F.coalesce("debit", z).alias("debit"), F.coalesce("credit", z).alias("credit"),
        F.when(is_debit, F.col("counter_account")).alias("counter_account"),
        F.lit(1).cast("long").alias("attachments"))


def control_totals(posting: DataFrame) -> DataFrame:
    """Per period: lines, summed debits and credits, their difference and balance."""
    z = zero_money()
    return (posting.groupBy(*K)
            .agg(F.count("*").alias("lines"),
                 F.coalesce(F.sum(F.coalesce("debit", z)), z).cast(MONEY_SUM).alias("debit_total"),
                 F.coalesce(F.sum(F.coalesce("credit", z)), z).cast(MONEY_SUM).alias("credit_total"))
            .withColumn("difference", (F.col("debit_total") - F.col("credit_total")).cast(MONEY_SUM))
            .withColumn("balanced", F.col("difference") == 0))


def preview(draft: DataFrame) -> DataFrame:
    """First five and last three lines of each voucher, memo cut to ten characters."""
    lines = F.count("*").over(Window.partitionBy(*K))
    return (draft.withColumn("_lines", lines)
            .filter((F.col("line_no") <= 5) | (F.col("line_no") > F.col("_lines") - 3))
            .select(*K, "line_no", "account", F.substring("memo", 1, 10).alias("memo_short"),
                    "debit", "credit"))


def _blank_zero(c: Column) -> Column:
    return F.when(c != 0, c)


def voucher_fields(lines: DataFrame, profile: str) -> DataFrame:
    """Project voucher lines to the 73 import fields in template order.

    lines needs LINE_COLUMNS (posting) or DRAFT_COLUMNS (draft) plus
    voucher_no and voucher_date. Posting export blanks zero amounts and flags,
    clears custom field 1 and sets foreign-currency and quantity fields to 0
    and the exchange rate to 1; the draft keeps zeros and the customer name.
    """
    posting = profile == "posting"
    date_text = F.date_format("voucher_date", "yyyy-MM-dd")
    null = F.lit(None).cast("string")
    values = {
        "会计期间": F.col("month"),
        "凭证类别字": F.lit(VOUCHER_TYPE),
        "凭证类别排序号": F.lit(1),
        "凭证编号": F.col("voucher_no"),
        "行号": F.col("line_no"),
        "制单日期": date_text,
        "附单据数": F.col("attachments"),
        "制单人": F.lit(PREPARER),
        "审核人": F.lit(REVIEWER),
        "记账人": F.lit(BOOKKEEPER),
        "记账标志": F.lit(1),
        "摘要": F.col("memo"),
        "科目编码": F.col("account"),
        "借方金额": _blank_zero(F.col("debit")) if posting else F.col("debit"),
        "贷方金额": _blank_zero(F.col("credit")) if posting else F.col("credit"),
        "客户编码": F.col("customer_code"),
        "对方科目编码": F.col("counter_account"),
        "日期": date_text,
    }
    if posting:
        values.update({"外币借方金额": F.lit(0), "外币贷方金额": F.lit(0), "汇率": F.lit(1),
                       "数量借方": F.lit(0), "数量贷方": F.lit(0)})
    else:
        values.update({f: F.lit(0) for f in VOUCHER_FLAG_FIELDS})
        values["自定义字段1"] = F.col("customer_name")
    return lines.select(*K, *[values.get(f, null).alias(f) for f in VOUCHER_FIELDS])
