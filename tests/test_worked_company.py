"""One invented company's December and January, with every result worked out by hand."""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
from decimal import Decimal as D

import pytest

from sheet_fixtures import HEADER, MARCH, customers, invoice, sheet_rows
from vatbook.jobs import groups, masters, sheets
from vatbook.sources.tables import SCHEMAS

DAY = lambda n: dt.datetime(2026, 2, n)


def _numbered(number, *values):
    cells, fills = invoice(*values)
    return [*cells[:3], number, *cells[4:]], fills


DECEMBER = [
    (["本月开出专票"], [None]), (HEADER, [None] * 8),
    _numbered(" 77", "甲　公司", "1", "1234577.80", "1234567.80", "10"),  # a full-width blank in the name
    _numbered("77\t", "甲公司", "1", "50", "45", "5"),
    _numbered("78", "甲公司", "1", "1,000", "900", "100"),
    _numbered("", "乙", "1", "20", "18", "2", "FFFFFF00"),
    invoice("小计", "3", "1", "1", "1"),
]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("company"))
    requests = [(1, "B1", 2026, 1, 7, None, "draft", DAY(1)), (2, "B1", 2025, 12, 8, dt.date(2026, 1, 9), "posting", DAY(1)),
                (3, "B2", 2026, 5, 9, None, "posting", DAY(1))]
    suppliers = [("S2", "Ａ 社", "", 1), ("0S", "旧", "", 2), ("S1", "A社", "A", 3)]
    row = lambda batch, day, n, code, name, short=None: (batch, "s.csv", DAY(day), n, code, name, short)
    imports = [row("late", 3, 1, "N1", "新一"), row("late", 3, 2, " S1 ", "A社"), row("early", 2, 1, "N2", "新二"),
               row("early", 2, 2, "N1", "先"), row("early", 2, 3, "N2", "新二二", "二"), row("early", 2, 3, "N2", "新二二", "二")]
    table = lambda name, rows=(): spark.createDataFrame(list(rows), SCHEMAS[name])
    tables = {"sheet_rows": sheet_rows(spark, DECEMBER, year=2025, month=12).unionByName(sheet_rows(spark, MARCH, month=1)),
              "customer_master": customers(spark), "close_requests": table("close_requests", requests),
              "supplier_master": table("supplier_master", suppliers), "supplier_imports": table("supplier_imports", imports)}
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_section_statistics(spark, base):
    got = {(r.month, r.section): tuple(r[4:]) for r in sheets.section_statistics(spark, base).collect()}
    assert got == {(12, "special"): (2, 1, 1, D("1234612.80"), D("15.00")), (1, "special"): (3, 1, 3, D("250.00"), D("32.50")),
                   (1, "ordinary"): (3, 1, 0, D("450.00"), D("27.00")), (1, "input"): (1, 1, 0, D("400.00"), D("52.00"))}


def test_group_receivables(spark, base):
    got = {(r.month, r.group_name): (r.customers, r.books, r.gross) for r in groups.group_receivables(spark, base).collect()}
    assert got == {(12, "甲　公司"): (0, 1, D("1234577.80")), (12, "甲公司"): (1, 1, D("50.00")), (1, "甲公司"): (1, 1, D("162.50")),
                   (1, "乙有限公司"): (1, 1, D("226.00")), (1, "丙集团"): (1, 1, D("318.00")), (1, "丁商店"): (0, 1, D("53.00"))}


def test_supplier_import(spark, base, tmp_path):
    out = str(tmp_path / "import")
    got = [tuple(r) for r in masters.supplier_import(spark, base, out).orderBy("seq_order").collect()]
    assert got == [("S2", "Ａ 社", "", 1), ("0S", "旧", "", 2), ("S1", "A社", "", 3), ("N2", "新二二", "二", 4), ("N1", "新一", "", 5)]
    counts = {r.batch_id: (r.imported, r.updated, r.skipped) for r in spark.read.parquet(f"{out}/import_counts").collect()}
    assert counts == {"early": (2, 1, 0), "late": (0, 2, 0)}


def test_master_files_and_equal_names(spark, base, tmp_path):
    out = tmp_path / "export"
    masters.master_export(spark, base, str(out))
    lines = [row for part in sorted((out / "supplier").glob("part-*.csv")) for row in csv.reader(part.read_text("utf-8").splitlines())]
    assert lines[0] == ["供应商编号", "供应商名称", "供应商简称"]
    assert [r for r in lines if r != lines[0]] == [["0S", "旧", ""], ["S1", "A社", "A"], ["S2", "Ａ 社", ""]]
    assert {(r.kind, r.norm_name, r.code, r.group_size) for r in masters.master_duplicate_names(spark, base).collect()} == {
        ("supplier", "A社", "S1", 2), ("supplier", "A社", "S2", 2)}
