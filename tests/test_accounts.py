"""Balances, VAT returns, statements and subtotals, against plain walks over the same rows."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from decimal import Decimal as D

import pytest

from sheet_fixtures import HEADER, invoice, sheet_rows
from vatbook.books import Books
from vatbook.config import SECTIONS
from vatbook.functions.amounts import NUMBER_PATTERN
from vatbook.jobs import  masters, sheets
from vatbook.operators import invoices
from vatbook.operators import masters as M


def plain_subtotals(layout) -> dict:
    """Subtotal rows found by walking each sheet from top to bottom."""
    dropped = {(r.book_id, r.year, r.month, r.row_no) for r in invoices.dropped_rows(layout).collect()}
    kept = {(r.book_id, r.year, r.month, r.row_no) for r in invoices.invoice_details(layout).collect()}
    rows = defaultdict(dict)
    for r in layout.collect():
        rows[r.book_id, r.year, r.month][r.row_no] = r
    found = {}
    for period, sheet in rows.items():
        any_row = next(iter(sheet.values()))
        starts = {s: any_row[f"start_{s}"] for s in SECTIONS if any_row[f"start_{s}"] is not None}
        for s, start in starts.items():
            header = any_row[f"header_{s}"]
            end = min((o for o in starts.values() if o > start), default=len(sheet) + 1)
            titles = any_row[f"header_cells_{s}"] or []
            if header is None:
                continue
            cell = lambda n, title: dict(zip(reversed(range(len(sheet[n].cells))), reversed(sheet[n].cells))).get(titles.index(title) if title in titles else -1)
            at = next((n for n in range(header + 1, end) if re.search("小计|合计", cell(n, "单位名称") or "")), None)
            if at is None:
                continue
            for measure, title in (("invoice_count", "发票张数"), ("gross", "单票合计"), ("net", "金额"), ("tax", "税额")):
                value = lambda n: (D(text).quantize(D("0.01"), "ROUND_HALF_UP")
                                   if re.match(NUMBER_PATTERN, text := (cell(n, title) or "").strip(" \t\n\r\f\v")) else None)
                if value(at) is None:
                    continue
                sums = [sum((value(n) or D(0) for n in range(header + 1, at) if test((*period, n))), D(0))
                        for test in (kept.__contains__, dropped.__contains__, lambda k: k not in kept and k not in dropped)]
                found[(*period, s, measure)] = (value(at), *sums, value(at) - sum(sums))
    return found


def test_subtotals_equal_a_walk(spark, odd_dir):
    got = {tuple(r[:5]): tuple(r[5:]) for r in sheets.subtotal_check(spark, odd_dir).collect()}
    assert got == plain_subtotals(Books(spark, odd_dir).layout) and got


def test_subtotal_beyond_the_end_of_the_last_section(spark):
    """A blank row ends the section, so the invoice and the subtotal after it are never read."""
    sheet = [(["本月开出专票"], [None]), (HEADER, [None] * 8), invoice("甲", "1", "10", "9", "1"), invoice("乙", "1", "20", "18", "2", "FFFFFF00"),
             ([], []), invoice("丙", "1", "40", "36", "x"), invoice("小计", "", "71", "63", "7"), invoice("合计", "", "1", "1", "1")]
    rows = invoices.subtotals(Books(spark, "", sheet_rows=sheet_rows(spark, sheet)).layout).collect()
    assert {r.measure: tuple(map(int, r[5:])) for r in rows} == {
        "gross": (71, 10, 20, 40, 1), "net": (63, 9, 18, 36, 0), "tax": (7, 1, 2, 0, 4)}


def plain_merge(records: list) -> dict:
    """Records in order of creation, merged by repeated passes until no group changes."""
    def keys(r):
        name = re.sub(r"\s", "", unicodedata.normalize("NFKC", r[1] or ""))
        code = re.sub(r"\s", "", r[0])
        return {k for k in (("name", name), ("code", code.lstrip("0") or code[-1:])) if k[1]}
    group = list(range(len(records)))
    while True:
        least = {}
        for i, r in enumerate(records):
            for k in keys(r):
                least[k] = min(least.get(k, i), group[i])
        new = [min([group[i], *(least[k] for k in keys(r))]) for i, r in enumerate(records)]
        new = [new[g] for g in new]
        if new == group:
            break
        group = new
    first = lambda g, f: next((r[f] for i, r in enumerate(records) if group[i] == g and (r[f] or "").strip()), "")
    return {r[0]: (records[g][0], *(first(g, f) for f in (1, 2, 3))) for r, g in zip(records, group)}


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_merge_equals_repeated_passes(spark, data_dir, tmp_path, tables):
    base = f"{data_dir}/{tables}"
    b = Books(spark, base)
    current = masters.customer_versions(b).filter("is_current").join(masters.customer_places(b), "code").orderBy("place")
    records = [(r.code, r.name, r.short_name, r.parent_name) for r in current.collect()]
    got = {r.code: tuple(r[1:]) for r in masters.master_merge(spark, base, str(tmp_path / "out")).collect()}
    expected = plain_merge(records)
    assert got == expected and any(code != merged[0] for code, merged in expected.items())
    written = [r[:4] for r in map(tuple, spark.read.parquet(str(tmp_path / "out" / "customer_master")).orderBy("seq").collect())]
    assert written == [(code, *merged[1:]) for code, merged in ((r[0], expected[r[0]]) for r in records) if code == merged[0]]


def test_merging_links_through_other_records(spark):
    rows = [("007", "甲 公司", "", None), ("7", "乙", " ", "总"), ("8", "乙", "乙乙", ""), ("000", " ", None, None), ("0", "", None, None), ("９", "甲公司", "", "")]
    table = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "code string, name string, short_name string, parent_name string, place int")
    got = {r.code: tuple(r[1:]) for r in M.merged_companies(table).collect()}
    company = ("007", "甲 公司", "乙乙", "总")
    assert got == {"007": company, "7": company, "8": company, "９": company, "000": ("000", "", "", ""), "0": ("000", "", "", "")}
    again = M.merged_companies(table.select("code", "place").join(spark.createDataFrame(
        [(c, *v[1:]) for c, v in got.items() if c == v[0]], "code string, name string, short_name string, parent_name string"), "code"))
    assert {r.code: r.merged_code for r in again.collect()} == {"007": "007", "000": "000"}
