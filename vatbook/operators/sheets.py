"""Sheet layout: effective uploads, section bounds and header detection.

A decoded sheet is a run of rows keyed by (book_id, year, month, row_no).
Row position is data here: a section starts at its marker row, ends before the
next marker (or, for the last one, before the first blank or summary row) and
names its columns in a header row within its first rows.

All of it is expressed as windows partitioned by the period key K. The input
is shuffled once by K; every later window and aggregate is keyed by K or a
superset of it, so Spark reuses that partitioning and adds no exchange. A
group is one sheet, which a workbook bounds to about a million rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatbook.config import (HEADER_DATE_CELL, HEADER_NAME_CELL, HEADER_SEARCH_ROWS, K,
                            SECTION_MARKERS, SECTIONS)
from vatbook.functions.text import has_summary_keyword

def by_period() -> Window:
    return Window.partitionBy(*K)

# Per-period columns the layout adds to every row.
BOUND_COLUMNS = ([f"start_{s}" for s in SECTIONS] + [f"end_{s}" for s in SECTIONS]
                 + [f"header_{s}" for s in SECTIONS] + ["max_row", "period_ok"])
PERIOD_COLUMNS = BOUND_COLUMNS + [f"header_cells_{s}" for s in SECTIONS]


def upload_order() -> Column:
    """Uploads compare by load time, then by file name."""
    return F.struct("loaded_at", "file_name")


def effective_rows(sheet_rows: DataFrame) -> DataFrame:
    """Rows of each period's effective upload, each row number once.

    The effective upload of K is the one with the greatest loaded_at, ties to
    the greatest file_name. Repeated loads of an upload hold identical rows,
    so keeping one row per (K, row_no) drops the copies.
    """
    # One sort by period and row serves this window, the copies and every window of the layout.
    rows = sheet_rows.repartition(*K).sortWithinPartitions(*K, "row_no")
    best = rows.withColumn("_best", F.max(upload_order()).over(by_period()))
    kept = best.filter(upload_order() == F.col("_best")).drop("_best")
    return kept.dropDuplicates([*K, "row_no"])


def first_cell() -> Column:
    return F.get(F.col("cells"), 0)


def sheet_layout(rows: DataFrame) -> DataFrame:
    """Annotate every effective row with its sheet's section bounds.

    Adds, per section s: start_s (marker row), end_s (last row), header_s
    (header row or null) and header_cells_s; plus max_row, period_ok (every
    present section has a header), zone (the section whose rows contain the
    row), header_cells (its zone's header) and section (the section whose
    data range holds the row, if any).

    Every pass is a window over the whole period, so the rows are sorted once.
    """
    df = rows.withColumn("_first", first_cell())
    # Pass 1: marker rows and the sheet's last row.
    df = df.select(
        "*",
        *[F.min(F.when(F.col("_first").contains(SECTION_MARKERS[s]), F.col("row_no")))
          .over(by_period()).alias(f"start_{s}") for s in SECTIONS],
        F.max("row_no").over(by_period()).alias("max_row"),
    )
    last_start = F.greatest(*[F.col(f"start_{s}") for s in SECTIONS])
    # Pass 2: the row that ends the last section, then each section's last row.
    stop_row = F.when((F.col("row_no") > last_start)
                      & (F.col("_first").isNull() | has_summary_keyword(F.col("_first"))),
                      F.col("row_no"))
    df = df.withColumn("_stop", F.min(stop_row).over(by_period()))
    last_end = F.coalesce(F.col("_stop") - 1, F.col("max_row"))
    ends = []
    for s in SECTIONS:
        start = F.col(f"start_{s}")
        later = [F.when(F.col(f"start_{o}") > start, F.col(f"start_{o}")) for o in SECTIONS if o != s]
        ends.append(F.when(start.isNotNull(), F.coalesce(F.least(*later) - 1, last_end)).alias(f"end_{s}"))
    df = df.select("*", *ends)
    zone = F.coalesce(*[F.when(F.col("row_no").between(F.col(f"start_{s}"), F.col(f"end_{s}")), F.lit(s))
                        for s in SECTIONS])
    zone_start = F.coalesce(*[F.when(F.col("zone") == s, F.col(f"start_{s}")) for s in SECTIONS])
    df = df.withColumn("zone", zone).withColumn("_zone_start", zone_start)
    # Pass 3: every section's header row, within its first rows, and its cells.
    is_header = (F.col("zone").isNotNull()
                 & F.array_contains("cells", HEADER_NAME_CELL) & F.array_contains("cells", HEADER_DATE_CELL)
                 & (F.col("row_no") <= F.col("_zone_start") + (HEADER_SEARCH_ROWS - 1)))
    header_rank = {s: F.when(is_header & (F.col("zone") == s), F.col("row_no")) for s in SECTIONS}
    df = df.select("*", *[F.min(header_rank[s]).over(by_period()).alias(f"header_{s}") for s in SECTIONS],
                   *[F.min_by(F.col("cells"), header_rank[s]).over(by_period()).alias(f"header_cells_{s}") for s in SECTIONS])
    of_zone = lambda name: F.coalesce(*[F.when(F.col("zone") == s, F.col(f"{name}_{s}")) for s in SECTIONS])
    df = df.withColumn("zone_header", of_zone("header")).withColumn("header_cells", of_zone("header_cells"))
    headerless = [F.col(f"start_{s}").isNotNull() & F.col(f"header_{s}").isNull() for s in SECTIONS]
    section = F.when(F.col("zone_header").isNotNull() & (F.col("row_no") > F.col("zone_header")),
                     F.col("zone"))
    return (df.drop("_stop", "_first", "_zone_start")
            .withColumn("period_ok", ~(headerless[0] | headerless[1] | headerless[2]))
            .withColumn("section", section))


def period_rows(layout: DataFrame) -> DataFrame:
    """One row per period holding its per-period layout columns (no shuffle)."""
    return layout.filter(F.col("row_no") == F.col("max_row")).select(*K, *PERIOD_COLUMNS)


def _present_sorted(periods: DataFrame) -> Column:
    """Present sections as structs (start, order, name, header, end), in sheet order."""
    items = [F.struct(F.col(f"start_{s}").alias("start"), F.lit(i).alias("order"),
                      F.lit(s).alias("section"), F.col(f"header_{s}").alias("header_row"),
                      F.col(f"end_{s}").alias("end_row"))
             for i, s in enumerate(SECTIONS)]
    return F.array_sort(F.filter(F.array(*items), lambda x: x["start"].isNotNull()))


def section_bounds(periods: DataFrame) -> DataFrame:
    """One row per period and present section: position, marker, last and header rows."""
    return (periods
            .select(*K, F.posexplode(_present_sorted(periods)).alias("pos", "b"))
            .select(*K, F.col("b.section").alias("section"),
                    (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("b.start").alias("start_row"), F.col("b.end_row").alias("end_row"),
                    F.col("b.header_row").alias("header_row")))


def period_status_columns(periods: DataFrame) -> DataFrame:
    """Per period: sections in sheet order, headerless ones, order check and status."""
    present = _present_sorted(periods)
    sections = F.transform(present, lambda x: x["section"])
    headerless = F.transform(F.filter(present, lambda x: x["header_row"].isNull()),
                             lambda x: x["section"])
    orders = F.transform(present, lambda x: x["order"])
    out_of_order = F.array_sort(orders) != orders
    status = (F.when(F.size(sections) == 0, F.lit("no_sections"))
              .when(F.size(headerless) > 0, F.lit("missing_header"))
              .otherwise(F.lit("ok")))
    missing = F.filter(F.array(*[F.when(F.col(f"start_{s}").isNull(), F.lit(s)) for s in SECTIONS]),
                       lambda x: x.isNotNull())
    return periods.select(*K, "period_ok", status.alias("status"), sections.alias("sections"),
                          headerless.alias("headerless"), out_of_order.alias("out_of_order"),
                          missing.alias("missing_sections"), "max_row")
