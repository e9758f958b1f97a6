"""Jobs over decoded sheets: uploads, section layout and invoice rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatbook.books import Books
from vatbook.config import INVOICE_HEADERS, K, SECTIONS
from vatbook.functions.amounts import MONEY_SUM, money_sum
from vatbook.functions.periods import next_period_start, period_label
from vatbook.functions.text import has_summary_keyword, strip_ascii
from vatbook.operators import invoices, sheets

STANDARD_HEADER = [title for title, _ in INVOICE_HEADERS]


def uploads(sheet_rows: DataFrame) -> DataFrame:
    """One row per upload (file_name, loaded_at) with its period, row count and last row."""
    return (sheet_rows.groupBy(*K, "file_name", "loaded_at")
            .agg(F.count_distinct("row_no").alias("row_count"), F.max("row_no").alias("last_row"),
                 F.count("*").alias("total_rows")))


def latest_uploads(spark: SparkSession, base: str) -> DataFrame:
    """The effective upload of each period: newest loaded_at, ties to the greatest file name."""
    up = uploads(Books(spark, base).sheet_rows)
    best = F.max_by(F.struct("file_name", "loaded_at", "row_count", "last_row"),
                    F.struct("loaded_at", "file_name"))
    return (up.groupBy(*K).agg(best.alias("b"), F.count("*").alias("upload_count"))
            .select(*K, "b.file_name", "b.loaded_at", F.col("b.row_count").cast("long").alias("row_count"),
                    "b.last_row", "upload_count"))


def repeated_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Uploads loaded more than once: the largest copy count and the surplus rows."""
    rows = Books(spark, base).sheet_rows
    groups = rows.groupBy("file_name", "loaded_at", "row_no", *K).agg(F.count("*").alias("n"))
    # Texts to keep make Spark sort what it groups, so they wait until one row per sheet is left.
    sheets_of = groups.groupBy("file_name", "loaded_at", *K).agg(
        F.max("n").alias("copies"), (F.sum("n") - F.count("*")).alias("extra_rows"))
    return (sheets_of.groupBy("file_name", "loaded_at")
            .agg(F.first("book_id").alias("book_id"), F.first("year").alias("year"),
                 F.first("month").alias("month"), F.max("copies").alias("copies"),
                 F.sum("extra_rows").alias("extra_rows"))
            .filter(F.col("copies") > 1))


def late_uploads(spark: SparkSession, base: str, days: int = 45) -> DataFrame:
    """Uploads decoded more than `days` days after their period ended."""
    up = uploads(Books(spark, base).sheet_rows)
    end = next_period_start(F.col("year"), F.col("month"))
    lag = F.col("loaded_at") - end.cast("timestamp_ntz")
    newest = F.max("loaded_at").over(sheets.by_period())
    return (up.withColumn("_newest", newest)
            .filter(F.col("loaded_at") > end + F.expr(f"INTERVAL {int(days)} DAYS"))
            .select("file_name", "loaded_at", *K,
                    F.extract(F.lit("DAY"), lag).cast("int").alias("lag_days"),
                    (F.col("_newest") > F.col("loaded_at")).alias("superseded")))


def file_periods(spark: SparkSession, base: str) -> DataFrame:
    """Month read from each file name (digits before the first 月) against the decoded months."""
    rows = Books(spark, base).sheet_rows
    per_file = rows.groupBy("file_name").agg(F.collect_set("month").alias("months"))
    last_segment = F.element_at(F.split(F.col("file_name"), "/"), -1)
    digits = F.regexp_extract(last_segment, r"^[^月]*?([0-9]+)月", 1)
    name_month = F.when(digits != "", digits.try_cast("int"))
    return per_file.select(
        "file_name", name_month.alias("name_month"),
        F.when(name_month.isNotNull(),
               F.forall("months", lambda m: m == name_month)).alias("matches"))


def section_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Each present section of every effective sheet: position, marker, last and header rows."""
    return Books(spark, base).bounds


def close_status(spark: SparkSession, base: str) -> DataFrame:
    """Per period with a sheet: closable or why not, with the sections present."""
    return Books(spark, base).status.select(*K, "status", "sections", "headerless", "out_of_order")


def header_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Sections whose header is missing, lacks a standard column or orders them differently."""
    books = Books(spark, base)
    header_cells = F.coalesce(*[F.when(F.col("section") == s, F.col(f"header_cells_{s}"))
                                for s in SECTIONS])
    with_cells = books.bounds.join(books.periods.select(*K, *[f"header_cells_{s}" for s in SECTIONS]),
                                   list(K)).withColumn("header", header_cells)
    std = F.array(*[F.lit(t) for t in STANDARD_HEADER])
    incomplete = F.exists(std, lambda t: ~F.coalesce(F.array_contains(F.col("header"), t), F.lit(False)))
    reordered = F.slice(F.col("header"), 1, len(STANDARD_HEADER)) != std
    kind = (F.when(F.col("header_row").isNull(), F.lit("missing"))
            .when(incomplete, F.lit("incomplete"))
            .when(reordered, F.lit("reordered")))
    return (with_cells.withColumn("kind", kind).filter(F.col("kind").isNotNull())
            .select(*K, "section", "kind",
                    F.when(F.col("header_row").isNotNull(), F.col("header")).alias("header")))


def rows_after_sections(spark: SparkSession, base: str) -> DataFrame:
    """Invoice-like rows after the last section's end, which the close ignores."""
    layout = Books(spark, base).layout
    last_end = F.greatest(*[F.col(f"end_{s}") for s in SECTIONS])
    first = F.get(F.col("cells"), 0)
    sixth = F.get(F.col("cells"), 5)
    return (layout.filter(last_end.isNotNull() & (F.col("row_no") > last_end)
                          & (F.size("cells") >= 6) & first.isNotNull()
                          & ~has_summary_keyword(first) & sixth.isNotNull())
            .select(*K, "row_no", first.alias("first_cell"), sixth.alias("sixth_cell")))


def invoice_details(spark: SparkSession, base: str) -> DataFrame:
    """Typed invoice rows of every section with a header, kept rows only."""
    return Books(spark, base).details.select(*invoices.INVOICE_COLUMNS)


def dropped_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every data-range row left out of the invoice rows, with its reason."""
    return invoices.dropped_rows(Books(spark, base).layout)


def rejected_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Invoice rows whose amount or count cell is not a number, one row per bad field."""
    return invoices.rejected_amounts(Books(spark, base).layout)


def section_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total row of each present section with a header, zeros for an empty one."""
    books = Books(spark, base)
    return invoices.section_totals(books.details, books.bounds)


def subtotal_check(spark: SparkSession, base: str) -> DataFrame:
    """Subtotals typed into the sheets against what the close takes, drops and ignores of their rows."""
    return invoices.subtotals(Books(spark, base).layout)


def section_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Per section with a header: rows kept, dropped by colour, dropped otherwise, net and tax kept."""
    books = Books(spark, base)
    rows = invoices.data_rows(books.layout)
    kept = F.col("reason").isNull()
    net = invoices.parse_trimmed(F.col("net_num"))
    tax = invoices.parse_trimmed(F.col("tax_num"))
    stats = (rows.groupBy(*K, "section")
             .agg(F.count_if(kept).alias("kept_rows"),
                  F.count_if(F.col("reason") == "highlight").alias("colour_dropped"),
                  F.count_if(~kept & (F.col("reason") != "highlight")).alias("other_dropped"),
                  money_sum(F.when(kept, net)).alias("net"), money_sum(F.when(kept, tax)).alias("tax")))
    present = books.bounds.filter(F.col("header_row").isNotNull()).select(*K, "section")
    z = F.lit(0).cast(MONEY_SUM)
    return (present.join(stats, [*K, "section"], "left")
            .select(*K, "section",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("kept_rows", "colour_dropped", "other_dropped")],
                    F.coalesce("net", z).alias("net"), F.coalesce("tax", z).alias("tax")))


def strict_colour_exclusions(spark: SparkSession, base: str) -> DataFrame:
    """Rows the substring colour rule and the exact yellow/green rule treat differently."""
    rows = invoices.data_rows(Books(spark, base).layout)
    rows = rows.filter(F.col("reason").isNull() | F.col("reason").isin("highlight", "bad_amount"))
    loose = invoices.is_highlighted(F.col("fill_rgb"))
    strict = invoices.is_strictly_highlighted(F.col("fill_rgb"))
    return (rows.select(*K, "row_no", "fill_rgb", loose.alias("loose"), strict.alias("strict"))
            .filter(F.col("loose") != F.col("strict")))


def credit_notes(spark: SparkSession, base: str) -> DataFrame:
    """Per period and section: invoice rows, credit-note rows and their share of net."""
    d = Books(spark, base).details
    is_credit = F.col("net") < 0
    return (d.groupBy(*K, "section")
            .agg(F.count("*").alias("rows"), F.count_if(is_credit).alias("credit_rows"),
                 money_sum(F.when(is_credit, F.col("net"))).alias("credit_net"),
                 money_sum(F.col("net")).alias("net")))


def gross_mismatch_rows(spark: SparkSession, base: str) -> DataFrame:
    """Invoice rows whose gross differs from net plus tax (all three present)."""
    d = Books(spark, base).details
    gap = (F.col("gross") - F.col("net") - F.col("tax")).cast(MONEY_SUM)
    return (d.filter(F.col("gross").isNotNull() & F.col("net").isNotNull() & F.col("tax").isNotNull())
            .withColumn("gap", gap).filter(F.col("gap") != 0)
            .select(*K, "section", "row_no", "party_name", "gross", "net", "tax", "gap"))


def repeated_invoice_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Invoice numbers entered in two or more rows of a book, per side."""
    d = Books(spark, base).details
    number = strip_ascii(F.col("invoice_no"))
    side = F.when(F.col("section") == "input", F.lit("input")).otherwise(F.lit("issued"))
    rows = (d.select("book_id", number.alias("number"), side.alias("side"),
                     period_label(F.col("year"), F.col("month")).alias("period"), "net")
            .filter(F.col("number").isNotNull() & (F.col("number") != "")))
    return (rows.groupBy("book_id", "number", "side")
            .agg(F.count("*").alias("occurrences"),
                 F.array_sort(F.collect_set("period")).alias("periods"),
                 money_sum(F.col("net")).alias("net"))
            .filter(F.col("occurrences") >= 2))


# DuckDB SQL restating the query over the input tables registered as views. The shared
# part restates the sheet rules: effective upload per period, marker rows,
# section ends, header rows and the data rows of sections with a header.
EFFECTIVE_SHEETS_SQL = r"""
WITH uploads AS (
  SELECT DISTINCT book_id, year, month, file_name, loaded_at FROM sheet_rows
), best AS (
  SELECT * FROM uploads
  QUALIFY row_number() OVER (PARTITION BY book_id, year, month ORDER BY loaded_at DESC, file_name DESC) = 1
), eff AS (
  SELECT DISTINCT ON (s.book_id, s.year, s.month, s.row_no)
         s.book_id, s.year, s.month, s.row_no, s.cells, s.fills
  FROM sheet_rows s JOIN best b USING (book_id, year, month, file_name, loaded_at)
), marks AS (
  SELECT book_id, year, month, max(row_no) AS max_row,
         min(row_no) FILTER (WHERE contains(cells[1], '本月开出专票')) AS s_special,
         min(row_no) FILTER (WHERE contains(cells[1], '本月开出普票')) AS s_ordinary,
         min(row_no) FILTER (WHERE contains(cells[1], '本月收到进项')) AS s_input
  FROM eff GROUP BY book_id, year, month
), secs AS (
  SELECT book_id, year, month, max_row, 'special' AS section, 0 AS ord, s_special AS start_row FROM marks WHERE s_special IS NOT NULL
  UNION ALL SELECT book_id, year, month, max_row, 'ordinary', 1, s_ordinary FROM marks WHERE s_ordinary IS NOT NULL
  UNION ALL SELECT book_id, year, month, max_row, 'input', 2, s_input FROM marks WHERE s_input IS NOT NULL
), nexts AS (
  SELECT a.*,
         (SELECT min(b.start_row) FROM secs b WHERE b.book_id = a.book_id AND b.year = a.year
            AND b.month = a.month AND b.start_row > a.start_row) AS next_start,
         (SELECT max(b.start_row) FROM secs b WHERE b.book_id = a.book_id AND b.year = a.year
            AND b.month = a.month) AS last_start
  FROM secs a
), stops AS (
  SELECT n.book_id, n.year, n.month, min(e.row_no) AS stop_row
  FROM (SELECT DISTINCT book_id, year, month, last_start FROM nexts) n
  JOIN eff e ON e.book_id = n.book_id AND e.year = n.year AND e.month = n.month
  WHERE e.row_no > n.last_start AND (e.cells[1] IS NULL OR regexp_matches(e.cells[1], '小计|合计|统计|汇总'))
  GROUP BY ALL
), ends AS (
  SELECT n.*, coalesce(n.next_start - 1, s.stop_row - 1, n.max_row) AS end_row
  FROM nexts n LEFT JOIN stops s USING (book_id, year, month)
), bounds AS (
  SELECT x.book_id, x.year, x.month, x.section, x.ord, x.start_row, x.end_row,
         (SELECT min(e.row_no) FROM eff e WHERE e.book_id = x.book_id AND e.year = x.year AND e.month = x.month
            AND e.row_no BETWEEN x.start_row AND least(x.end_row, x.start_row + 4)
            AND list_contains(e.cells, '单位名称') AND list_contains(e.cells, '日期')) AS header_row
  FROM ends x
), ok_periods AS (
  SELECT book_id, year, month FROM marks
  WHERE NOT EXISTS (SELECT 1 FROM bounds b WHERE b.book_id = marks.book_id AND b.year = marks.year
                      AND b.month = marks.month AND b.header_row IS NULL)
), raw AS (
  SELECT b.book_id, b.year, b.month, b.section, e.row_no, e.fills[6] AS fill_rgb,
         e.cells[list_position(h.cells, '单位名称')] AS party_name,
         e.cells[list_position(h.cells, '日期')] AS invoice_date,
         e.cells[list_position(h.cells, '发票张数')] AS count_text,
         e.cells[list_position(h.cells, '发票号')] AS invoice_no,
         e.cells[list_position(h.cells, '单票合计')] AS gross_text,
         e.cells[list_position(h.cells, '金额')] AS net_text,
         e.cells[list_position(h.cells, '税额')] AS tax_text,
         e.cells[list_position(h.cells, '备注')] AS remark
  FROM bounds b
  JOIN eff h ON h.book_id = b.book_id AND h.year = b.year AND h.month = b.month AND h.row_no = b.header_row
  JOIN eff e ON e.book_id = b.book_id AND e.year = b.year AND e.month = b.month
   AND e.row_no > b.header_row AND e.row_no <= b.end_row
), trimmed AS (
  SELECT *,
         regexp_replace(count_text, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS count_num,
         regexp_replace(gross_text, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS gross_num,
         regexp_replace(net_text, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS net_num,
         regexp_replace(tax_text, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS tax_num
  FROM raw
), details AS (
  SELECT book_id, year, month, section, row_no, party_name, invoice_date,
         round(TRY_CAST(count_num AS DECIMAL(38,16)), 2)::DECIMAL(18,2) AS invoice_count, invoice_no,
         round(TRY_CAST(gross_num AS DECIMAL(38,16)), 2)::DECIMAL(18,2) AS gross,
         round(TRY_CAST(net_num AS DECIMAL(38,16)), 2)::DECIMAL(18,2) AS net,
         round(TRY_CAST(tax_num AS DECIMAL(38,16)), 2)::DECIMAL(18,2) AS tax,
         remark, fill_rgb
  FROM trimmed
  WHERE party_name IS NOT NULL AND NOT regexp_matches(party_name, '小计|合计|统计|汇总')
    AND NOT contains(upper(coalesce(fill_rgb, '')), 'FFFF00') AND NOT contains(upper(coalesce(fill_rgb, '')), '92D050')
    AND (count_num IS NULL OR regexp_full_match(count_num, '-?[0-9]+(\.[0-9]+)?'))
    AND (gross_num IS NULL OR regexp_full_match(gross_num, '-?[0-9]+(\.[0-9]+)?'))
    AND (net_num IS NULL OR regexp_full_match(net_num, '-?[0-9]+(\.[0-9]+)?'))
    AND (tax_num IS NULL OR regexp_full_match(tax_num, '-?[0-9]+(\.[0-9]+)?'))
)
"""

SECTION_BOUNDS_SQL = EFFECTIVE_SHEETS_SQL + """
SELECT book_id, year, month, section,
       CAST(row_number() OVER (PARTITION BY book_id, year, month ORDER BY start_row, ord) AS INTEGER) AS position,
       start_row, CAST(end_row AS INTEGER) AS end_row, header_row
FROM bounds
"""

INVOICE_DETAILS_SQL = EFFECTIVE_SHEETS_SQL + """
SELECT * FROM details
"""

LATEST_UPLOADS_SQL = """
WITH u AS (
  SELECT book_id, year, month, file_name, loaded_at, count(DISTINCT row_no) AS row_count,
         max(row_no) AS last_row
  FROM sheet_rows GROUP BY ALL
)
SELECT book_id, year, month, file_name, loaded_at, row_count, last_row,
       count(*) OVER (PARTITION BY book_id, year, month) AS upload_count
FROM u
QUALIFY row_number() OVER (PARTITION BY book_id, year, month ORDER BY loaded_at DESC, file_name DESC) = 1
"""


def _details_sql(select: str) -> str:
    return EFFECTIVE_SHEETS_SQL + select


# DuckDB SQL restating section totals and per-row checks over the invoice rows.
SECTION_TOTALS_SQL = _details_sql("""
SELECT b.book_id, b.year, b.month, b.section, '合计' AS party_name,
       CAST(coalesce(sum(d.invoice_count), 0) AS DECIMAL(28,2)) AS invoice_count,
       CAST(coalesce(sum(d.gross), 0) AS DECIMAL(28,2)) AS gross,
       CAST(coalesce(sum(d.net), 0) AS DECIMAL(28,2)) AS net,
       CAST(coalesce(sum(d.tax), 0) AS DECIMAL(28,2)) AS tax
FROM bounds b LEFT JOIN details d USING (book_id, year, month, section)
WHERE b.header_row IS NOT NULL
GROUP BY b.book_id, b.year, b.month, b.section
""")

CREDIT_NOTES_SQL = _details_sql("""
SELECT book_id, year, month, section, count(*) AS rows, count(*) FILTER (WHERE net < 0) AS credit_rows,
       CAST(coalesce(sum(net) FILTER (WHERE net < 0), 0) AS DECIMAL(28,2)) AS credit_net,
       CAST(coalesce(sum(net), 0) AS DECIMAL(28,2)) AS net
FROM details GROUP BY ALL
""")

GROSS_MISMATCH_ROWS_SQL = _details_sql("""
SELECT book_id, year, month, section, row_no, party_name, gross, net, tax,
       CAST(gross - net - tax AS DECIMAL(28,2)) AS gap
FROM details
WHERE gross IS NOT NULL AND net IS NOT NULL AND tax IS NOT NULL AND gross <> net + tax
""")

SECTION_ROLLUP_SQL = _details_sql("""
SELECT book_id, year, month, section,
       CAST(4 - (grouping(book_id) + grouping(year) + grouping(month) + grouping(section)) AS INTEGER) AS level,
       count(*) AS rows, CAST(coalesce(sum(net), 0) AS DECIMAL(28,2)) AS net,
       CAST(coalesce(sum(tax), 0) AS DECIMAL(28,2)) AS tax
FROM details GROUP BY ROLLUP (book_id, year, month, section)
""")

_REASONS_SQL = """
, reasons AS (
  SELECT *,
         CASE WHEN party_name IS NULL THEN 'blank'
              WHEN regexp_matches(party_name, '小计|合计|统计|汇总') THEN 'summary'
              WHEN contains(upper(coalesce(fill_rgb, '')), 'FFFF00') OR contains(upper(coalesce(fill_rgb, '')), '92D050') THEN 'highlight'
              WHEN NOT ((count_num IS NULL OR regexp_full_match(count_num, '-?[0-9]+(\\.[0-9]+)?'))
                    AND (gross_num IS NULL OR regexp_full_match(gross_num, '-?[0-9]+(\\.[0-9]+)?'))
                    AND (net_num IS NULL OR regexp_full_match(net_num, '-?[0-9]+(\\.[0-9]+)?'))
                    AND (tax_num IS NULL OR regexp_full_match(tax_num, '-?[0-9]+(\\.[0-9]+)?'))) THEN 'bad_amount'
         END AS reason
  FROM trimmed
)
"""

DROPPED_ROWS_SQL = EFFECTIVE_SHEETS_SQL.rstrip() + _REASONS_SQL + """
SELECT book_id, year, month, section, row_no, party_name, reason, fill_rgb FROM reasons WHERE reason IS NOT NULL
"""

REJECTED_AMOUNTS_SQL = EFFECTIVE_SHEETS_SQL.rstrip() + _REASONS_SQL + """
SELECT book_id, year, month, section, row_no, field, value FROM (
  SELECT book_id, year, month, section, row_no, 'gross' AS field, gross_text AS value, gross_num AS num FROM reasons WHERE reason = 'bad_amount'
  UNION ALL SELECT book_id, year, month, section, row_no, 'net', net_text, net_num FROM reasons WHERE reason = 'bad_amount'
  UNION ALL SELECT book_id, year, month, section, row_no, 'tax', tax_text, tax_num FROM reasons WHERE reason = 'bad_amount'
  UNION ALL SELECT book_id, year, month, section, row_no, 'invoice_count', count_text, count_num FROM reasons WHERE reason = 'bad_amount'
) WHERE num IS NOT NULL AND NOT regexp_full_match(num, '-?[0-9]+(\\.[0-9]+)?')
"""

STRICT_COLOUR_EXCLUSIONS_SQL = EFFECTIVE_SHEETS_SQL.rstrip() + _REASONS_SQL + """
SELECT book_id, year, month, row_no, fill_rgb, loose, strict FROM (
  SELECT *, contains(upper(coalesce(fill_rgb, '')), 'FFFF00') OR contains(upper(coalesce(fill_rgb, '')), '92D050') AS loose,
         right(upper(coalesce(fill_rgb, '')), 6) IN ('FFFF00', '92D050') AS strict
  FROM reasons WHERE reason IS NULL OR reason IN ('highlight', 'bad_amount')
) WHERE loose <> strict
"""

CLOSE_STATUS_SQL = EFFECTIVE_SHEETS_SQL + """
SELECT m.book_id, m.year, m.month,
       CASE WHEN count(b.section) = 0 THEN 'no_sections'
            WHEN count(b.section) FILTER (WHERE b.header_row IS NULL) > 0 THEN 'missing_header' ELSE 'ok' END AS status,
       coalesce(list(b.section ORDER BY b.start_row, b.ord) FILTER (WHERE b.section IS NOT NULL), []) AS sections,
       coalesce(list(b.section ORDER BY b.start_row, b.ord) FILTER (WHERE b.section IS NOT NULL AND b.header_row IS NULL), []) AS headerless,
       coalesce(list(b.ord ORDER BY b.start_row, b.ord) FILTER (WHERE b.section IS NOT NULL)
                <> list(b.ord ORDER BY b.ord) FILTER (WHERE b.section IS NOT NULL), false) AS out_of_order
FROM marks m LEFT JOIN bounds b USING (book_id, year, month)
GROUP BY m.book_id, m.year, m.month
"""

HEADER_ANOMALIES_SQL = EFFECTIVE_SHEETS_SQL + """
SELECT b.book_id, b.year, b.month, b.section,
       CASE WHEN b.header_row IS NULL THEN 'missing'
            WHEN NOT list_has_all(h.cells, ['单位名称', '日期', '发票张数', '发票号', '单票合计', '金额', '税额', '备注']) THEN 'incomplete'
            ELSE 'reordered' END AS kind,
       h.cells AS header
FROM bounds b LEFT JOIN eff h ON h.book_id = b.book_id AND h.year = b.year AND h.month = b.month AND h.row_no = b.header_row
WHERE b.header_row IS NULL
   OR NOT list_has_all(h.cells, ['单位名称', '日期', '发票张数', '发票号', '单票合计', '金额', '税额', '备注'])
   OR h.cells[1:8] IS DISTINCT FROM ['单位名称', '日期', '发票张数', '发票号', '单票合计', '金额', '税额', '备注']
"""

ROWS_AFTER_SECTIONS_SQL = EFFECTIVE_SHEETS_SQL + """
SELECT e.book_id, e.year, e.month, e.row_no, e.cells[1] AS first_cell, e.cells[6] AS sixth_cell
FROM eff e JOIN (SELECT book_id, year, month, max(end_row) AS last_end FROM bounds GROUP BY ALL) x
  USING (book_id, year, month)
WHERE e.row_no > x.last_end AND len(e.cells) >= 6 AND e.cells[1] IS NOT NULL
  AND NOT regexp_matches(e.cells[1], '小计|合计|统计|汇总') AND e.cells[6] IS NOT NULL
"""

REPEATED_UPLOADS_SQL = """
WITH g AS (SELECT file_name, loaded_at, book_id, year, month, row_no, count(*) AS n FROM sheet_rows GROUP BY ALL)
SELECT file_name, loaded_at, any_value(book_id) AS book_id, any_value(year) AS year, any_value(month) AS month,
       max(n) AS copies, sum(n) - count(*) AS extra_rows
FROM g GROUP BY file_name, loaded_at HAVING max(n) > 1
"""

LATE_UPLOADS_SQL = """
WITH u AS (SELECT DISTINCT file_name, loaded_at, book_id, year, month FROM sheet_rows),
e AS (SELECT *, CAST(make_date(year, month, 1) + INTERVAL 1 MONTH AS TIMESTAMP) AS ended,
             max(loaded_at) OVER (PARTITION BY book_id, year, month) AS newest FROM u)
SELECT file_name, loaded_at, book_id, year, month,
       CAST(floor(epoch(loaded_at - ended) / 86400) AS INTEGER) AS lag_days, newest > loaded_at AS superseded
FROM e WHERE loaded_at > ended + INTERVAL 45 DAY
"""

FILE_PERIODS_SQL = """
WITH f AS (
  SELECT file_name, list(DISTINCT month) AS months,
         nullif(regexp_extract(string_split(file_name, '/')[-1], '^[^月]*?([0-9]+)月', 1), '') AS digits
  FROM sheet_rows GROUP BY file_name
)
SELECT file_name, CAST(digits AS INTEGER) AS name_month,
       CASE WHEN digits IS NOT NULL THEN list_bool_and(list_transform(months, lambda m: m = CAST(digits AS INTEGER))) END AS matches
FROM f
"""
