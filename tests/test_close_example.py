"""The worked March sheet: bounds, kept and dropped rows, totals, ledgers and voucher."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from sheet_fixtures import HEADER, MARCH, customers, invoice, sheet_rows
from vatbook.books import Books
from vatbook.operators import invoices


@pytest.fixture(scope="module")
def books(spark):
    return Books(spark, "", sheet_rows=sheet_rows(spark, MARCH), customer_master=customers(spark))


def test_section_bounds(books):
    got = {r.section: (r.position, r.start_row, r.end_row, r.header_row) for r in books.bounds.collect()}
    assert got == {"special": (1, 1, 9, 2), "ordinary": (2, 10, 15, 11), "input": (3, 16, 19, 17)}


def test_kept_and_dropped_rows(books):
    kept = sorted(r.row_no for r in books.details.collect())
    assert kept == [3, 4, 7, 12, 13, 14, 18]
    dropped = {r.row_no: r.reason for r in invoices.dropped_rows(books.layout).collect()}
    assert dropped == {5: "highlight", 6: "blank", 8: "summary", 9: "summary", 15: "highlight",
                       19: "highlight"}


def test_section_totals(books):
    got = {r.section: (r.invoice_count, r.gross, r.net, r.tax)
           for r in invoices.section_totals(books.details, books.bounds).collect()}
    assert got == {"special": (D("4.00"), D("282.50"), D("250.00"), D("32.50")),
                   "ordinary": (D("3.00"), D("477.00"), D("450.00"), D("27.00")),
                   "input": (D("1.00"), D("452.00"), D("400.00"), D("52.00"))}


def test_ledgers(books):
    rec = {r.party_name: (r.gross, r.invoice_count) for r in books.receivables.collect()}
    assert rec == {"甲公司": (D("162.50"), 3), "乙": (D("226.00"), 2), "丙集团": (D("318.00"), 1),
                   "丁商店": (D("53.00"), 1)}
    assert [r.party_name for r in books.payables.collect()] == ["戊供应商"]


def test_posting_voucher(books):
    lines = [(r.line_no, r.account, r.customer_code, r.debit, r.credit, r.attachments)
             for r in books.posting.orderBy("line_no").collect()]
    assert lines == [
        (1, "122", "003", D("318.00"), None, 1),
        (2, "122", "002", D("226.00"), None, 2),
        (3, "122", "001", D("162.50"), None, 3),
        (4, "122", None, D("53.00"), None, 1),
        (5, "501", None, None, D("700.00"), 7),
        (6, "2210102", None, None, D("59.50"), 7),
    ]
    memos = [r.memo for r in books.posting.orderBy("line_no").collect()]
    assert memos[0] == "3月应收账款" and memos[4] == "3月销售收入" and memos[5] == "3月销项税"


def test_resolution_and_unmatched(books):
    res = {r.party_name: (r.customer_code, r.via, r.candidates) for r in books.resolved.collect()}
    assert res["丙集团"] == ("003", "parent_name", 2)
    assert res["乙"] == ("002", "short_name", 1)
    assert res["甲公司"] == ("001", "name", 1)
    assert res["丁商店"] == (None, None, 0)
    assert [(r.party_name, r.rank) for r in books.unmatched.collect()] == [("丁商店", 1)]


def test_draft_voucher(books):
    draft = books.draft.orderBy("line_no").collect()
    assert [r.attachments for r in draft] == [1] * 6
    assert draft[0].credit == D("0.00") and draft[4].debit == D("0.00")
    assert draft[0].customer_name == "丙集团" and draft[4].customer_name is None
    assert draft[4].counter_account is None and draft[0].counter_account == "501,2210102"


def test_voucher_fields(books, spark):
    from vatbook.config import VOUCHER_FIELDS
    from vatbook.operators.vouchers import voucher_fields
    lines = books.posting.withColumn("voucher_no", F.lit(7)).withColumn(
        "voucher_date", F.to_date(F.lit("2026-03-31")))
    out = voucher_fields(lines, "posting")
    assert out.columns[3:] == list(VOUCHER_FIELDS) and len(VOUCHER_FIELDS) == 73
    first = out.orderBy("行号").first()
    assert first["贷方金额"] is None and first["汇率"] == 1 and first["制单日期"] == "2026-03-31"


def _only(spark, sheet, customer_rows=None):
    return Books(spark, "", sheet_rows=sheet_rows(spark, sheet), customer_master=customers(spark))


def test_header_found_in_fifth_row_not_sixth(spark):
    notes = [(["单位：元"], [None])] * 3
    found = [(["本月开出专票"], [None])] + notes + [(HEADER, [None] * 8), invoice("甲公司", "1", "1", "1", "0")]
    b = _only(spark, found)
    assert [r.header_row for r in b.bounds.collect()] == [5]
    missing = [(["本月开出专票"], [None])] + notes + [(["单位：元"], [None]), (HEADER, [None] * 8),
                                                     invoice("甲公司", "1", "1", "1", "0")]
    b = _only(spark, missing)
    assert [r.header_row for r in b.bounds.collect()] == [None]
    assert b.status.first().status == "missing_header"
    assert b.receivables.count() == 0


def test_reordered_columns_and_rejected_amount(spark):
    header = ["日期", "单位名称", "金额", "税额", "单票合计", "发票张数", "发票号", "备注"]
    sheet = [(["本月开出普票 (明细)"], [None]), (header, [None] * 8),
             (["2026-03-01", "甲公司", "100", "13", "113", "1", None, None], [None] * 8),
             (["2026-03-02", "乙", "1,000.00", "0", "1000", "1", None, None], [None] * 8),
             (["2026-03-03", "丙", " 88.005 ", "0", "88.01", "2.0", None, None], [None] * 8)]
    b = _only(spark, sheet)
    got = {r.party_name: (r.net, r.gross, r.invoice_count) for r in b.details.collect()}
    assert got == {"甲公司": (D("100.00"), D("113.00"), D("1.00")),
                   "丙": (D("88.01"), D("88.01"), D("2.00"))}
    rejected = [(r.field, r.value) for r in invoices.rejected_amounts(b.layout).collect()]
    assert rejected == [("net", "1,000.00")]


def test_equal_totals_break_ties_by_name(spark):
    sheet = [(["本月开出专票"], [None]), (HEADER, [None] * 8),
             invoice("乙", "1", "10", "10", "0"), invoice("甲", "1", "10", "10", "0")]
    b = _only(spark, sheet)
    order = [r.party_name for r in b.posting.filter("account = '122'").orderBy("line_no").collect()]
    assert order == sorted(order)


def test_all_sales_excluded_gives_two_zero_credits(spark):
    sheet = [(["本月开出专票"], [None]), (HEADER, [None] * 8),
             invoice("甲公司", "1", "113", "100", "13", "FFFF00")]
    b = _only(spark, sheet)
    lines = [(r.line_no, r.account, r.credit) for r in b.posting.orderBy("line_no").collect()]
    assert lines == [(1, "501", D("0.00")), (2, "2210102", D("0.00"))]
