"""Invoice rows: header promotion, row filters, amount parsing and section totals.

Data rows of a section are the rows after its header row up to its last row.
Fields are looked up by header name, so sections may order their columns
differently. A row is kept when it names a counterparty, is not a summary row,
is not highlighted and holds only numeric amounts; every other data row is
accounted for with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatbook.config import (AMOUNT_FIELDS, HIGHLIGHT_CELL_INDEX, HIGHLIGHT_COLOURS,
                            INVOICE_HEADERS, INVOICE_TYPES, K, SECTIONS, SUMMARY_KEYWORDS, TOTAL_ROW_NAME)
from vatbook.functions.amounts import (MONEY_SUM, NUMBER_PATTERN, money_sum,
                                       parse_trimmed, zero_money)
from vatbook.functions.text import has_summary_keyword, strip_ascii
from vatbook.operators.sheets import BOUND_COLUMNS

INVOICE_COLUMNS = (*K, "section", "row_no", "party_name", "invoice_date", "invoice_count",
                   "invoice_no", "gross", "net", "tax", "remark", "fill_rgb")


def fill_of_colour_cell() -> Column:
    """Fill colour of the cell the highlight rule reads (column F)."""
    return F.get(F.col("fills"), HIGHLIGHT_CELL_INDEX - 1)


def is_highlighted(fill: Column) -> Column:
    """Substring test of the upper-cased fill against yellow and green; no fill keeps the row."""
    up = F.upper(F.coalesce(fill, F.lit("")))
    return up.contains(HIGHLIGHT_COLOURS[0]) | up.contains(HIGHLIGHT_COLOURS[1])


def is_strictly_highlighted(fill: Column) -> Column:
    """Exact test: the last six digits of the upper-cased fill are yellow or green."""
    tail = F.substring(F.upper(F.coalesce(fill, F.lit(""))), -6, 6)
    return tail.isin(*HIGHLIGHT_COLOURS)


def _cell_of(header: Column, name: str) -> Column:
    pos = F.array_position(header, name).cast("int")
    return F.try_element_at(F.col("cells"), F.nullif(pos, F.lit(0)))


def data_rows(layout: DataFrame, with_period_rows: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every row inside a section's data range, with raw field texts and the drop reason.

    reason is null for a kept row, else the first of 'blank', 'summary',
    'highlight', 'bad_amount' that applies. Amount texts are trimmed once into
    *_num columns that parsing reads. `extra` names layout columns to keep.
    """
    period_row = F.col("row_no") == F.col("max_row")
    keep = F.col("section").isNotNull() | period_row if with_period_rows else F.col("section").isNotNull()
    rows = layout.filter(keep).withColumn("_period_row", period_row)
    header = F.col("header_cells")
    texts = {field: _cell_of(header, title) for title, field in INVOICE_HEADERS}
    # A generator looks the fields up once per row; filters on plain columns would repeat the lookup in every test.
    fields = F.struct(fill_of_colour_cell().alias("fill_rgb"), *[text.alias(f"{field}_text") for field, text in texts.items()],
                      *[strip_ascii(texts[f]).alias(f"{f}_num") for f in AMOUNT_FIELDS])
    df = rows.select(*K, "section", "row_no", "period_ok", "cells", "_period_row", *extra,
                     F.when(F.col("_period_row"), F.struct(*BOUND_COLUMNS)).alias("period"), F.inline(F.array(fields)))
    valid = [F.col(f"{f}_num").isNull() | F.col(f"{f}_num").rlike(NUMBER_PATTERN) for f in AMOUNT_FIELDS]
    df = df.withColumn("amounts_ok", valid[0] & valid[1] & valid[2] & valid[3])
    name = F.col("party_name_text")
    reason = (F.when(name.isNull(), F.lit("blank"))
              .when(has_summary_keyword(name), F.lit("summary"))
              .when(is_highlighted(F.col("fill_rgb")), F.lit("highlight"))
              .when(~F.col("amounts_ok"), F.lit("bad_amount")))
    return df.withColumn("reason", reason)


def typed(rows: DataFrame, *extra: str) -> DataFrame:
    """Typed invoice columns from the raw field texts, plus any extra columns named."""
    return rows.select(
        *K, "section", "row_no",
        F.col("party_name_text").alias("party_name"),
        F.col("invoice_date_text").alias("invoice_date"),
        parse_trimmed(F.col("invoice_count_num")).alias("invoice_count"),
        F.col("invoice_no_text").alias("invoice_no"),
        parse_trimmed(F.col("gross_num")).alias("gross"),
        parse_trimmed(F.col("net_num")).alias("net"),
        parse_trimmed(F.col("tax_num")).alias("tax"),
        F.col("remark_text").alias("remark"),
        "fill_rgb", "period_ok", "_period_row", *extra)


def sheet_data(layout: DataFrame) -> DataFrame:
    """Typed fields and drop reason of every data row, and of each sheet's last row, which also carries
    the sheet's bounds as `period`: all that a close needs of the sheets, in one narrow table."""
    return typed(data_rows(layout, with_period_rows=True), "reason", "period")


def is_kept() -> Column:
    """Whether a row of sheet_data is an invoice row."""
    return F.col("reason").isNull() & F.col("section").isNotNull()


def invoice_details(layout: DataFrame) -> DataFrame:
    """Kept invoice rows with typed amounts, one per kept data row (period_ok kept for filters)."""
    return typed(data_rows(layout).filter(F.col("reason").isNull()))


def dropped_rows(layout: DataFrame) -> DataFrame:
    """Data-range rows left out of the invoice rows, with the first reason that applies."""
    return (data_rows(layout).filter(F.col("reason").isNotNull())
            .select(*K, "section", "row_no", F.col("party_name_text").alias("party_name"),
                    "reason", "fill_rgb"))


def rejected_amounts(layout: DataFrame) -> DataFrame:
    """One row per kept-looking row and amount field whose text is not a number, or one too large for its type."""
    rows = data_rows(layout).filter(F.col("reason") == "bad_amount")
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"{f}_text").alias("value"),
                                F.col(f"{f}_num").alias("num"))
                       for f in AMOUNT_FIELDS])
    return (rows.select(*K, "section", "row_no", F.explode(fields).alias("f"))
            .filter(F.col("f.num").isNotNull() & ~F.col("f.num").rlike(NUMBER_PATTERN))
            .select(*K, "section", "row_no", F.col("f.field").alias("field"),
                    F.col("f.value").alias("value")))


def subtotals(layout: DataFrame) -> DataFrame:
    """Each subtotal typed into a sheet against the rows above it, per section and measure.

    A section's subtotal is the first row after its header whose name says so,
    before the next section. The rows between are kept as invoices, dropped,
    or ignored because they lie beyond the section's end.
    """
    starts = [F.col(f"start_{s}") for s in SECTIONS]
    latest = F.greatest(*[F.when(start <= F.col("row_no"), start) for start in starts])
    of_area = lambda name: F.coalesce(*[F.when(start == latest, F.col(f"{name}_{s}")) for s, start in zip(SECTIONS, starts)])
    area = F.coalesce(*[F.when(start == latest, F.lit(s)) for s, start in zip(SECTIONS, starts)])
    rows = (layout.withColumn("inside", F.col("section").isNotNull()).withColumn("_header", of_area("header"))
            .withColumn("header_cells", of_area("header_cells"))
            .withColumn("section", F.when(F.col("row_no") > F.col("_header"), area)))
    rows = data_rows(rows, extra=("inside",))
    name = F.col("party_name_text")
    is_subtotal = name.contains(SUMMARY_KEYWORDS[0]) | name.contains(SUMMARY_KEYWORDS[1])
    rows = rows.withColumn("_at", F.min(F.when(is_subtotal, F.col("row_no"))).over(Window.partitionBy(*K, "section")))
    above = F.col("row_no") < F.col("_at")
    kinds = {"kept": F.col("inside") & F.col("reason").isNull(), "dropped": F.col("inside") & F.col("reason").isNotNull(),
             "ignored": ~F.col("inside")}
    number = lambda f: F.when(F.col(f"{f}_num").rlike(NUMBER_PATTERN), parse_trimmed(F.col(f"{f}_num")))
    measures = ("invoice_count", "gross", "net", "tax")
    sums = rows.filter(F.col("row_no") <= F.col("_at")).groupBy(*K, "section").agg(*[
        F.struct(F.lit(f).alias("measure"), F.max(F.when(~above, number(f))).cast(MONEY_SUM).alias("stated"),
                 *[money_sum(F.when(above & chosen, number(f))).alias(kind) for kind, chosen in kinds.items()]).alias(f)
        for f in measures])
    gap = F.col("stated") - F.col("kept") - F.col("dropped") - F.col("ignored")
    return (sums.select(*K, "section", F.inline(F.array(*measures))).filter(F.col("stated").isNotNull())
            .withColumn("gap", gap.cast(MONEY_SUM)))


def split_data(layout: DataFrame) -> DataFrame:
    """Fields as cell texts and drop reason of every data row, and of each sheet's last row, which also
    carries the sheet's bounds: all that the standalone split needs of the sheets."""
    rows = data_rows(layout, with_period_rows=True)
    return rows.select(*K, "section", "row_no", "period_ok", "_period_row", "period", "reason",
                       *[F.col(f"{field}_text").alias(field) for _, field in INVOICE_HEADERS])


def split_rows(data: DataFrame) -> DataFrame:
    """Rows of the standalone split: blank and summary rows dropped, highlighted rows and
    unparsable amounts kept, every field as its cell text."""
    kept = F.col("reason").isNull() | F.col("reason").isin("highlight", "bad_amount")
    return data.filter(F.col("section").isNotNull() & kept).drop("_period_row", "period", "reason")


def split_row_id(*cols: Column) -> Column:
    """Stable row id: SHA-256 of the key fields joined by '|'."""
    return F.sha2(F.concat_ws("|", *[c.cast("string") for c in cols]), 256)


def invoice_type(section: Column) -> Column:
    expr = None
    for s, label in INVOICE_TYPES.items():
        expr = F.when(section == s, F.lit(label)) if expr is None else expr.when(section == s, F.lit(label))
    return expr


def section_totals(details: DataFrame, bounds: DataFrame) -> DataFrame:
    """Total row of each present section with a header; zeros for an empty section."""
    sums = (details.groupBy(*K, "section")
            .agg(money_sum(F.col("invoice_count")).alias("invoice_count"),
                 money_sum(F.col("gross")).alias("gross"),
                 money_sum(F.col("net")).alias("net"),
                 money_sum(F.col("tax")).alias("tax")))
    present = bounds.filter(F.col("header_row").isNotNull()).select(*K, "section")
    z = zero_money()
    return (present.join(sums, [*K, "section"], "left")
            .select(*K, "section", F.lit(TOTAL_ROW_NAME).alias("party_name"),
                    *[F.coalesce(F.col(c), z).cast(MONEY_SUM).alias(c)
                      for c in ("invoice_count", "gross", "net", "tax")]))
