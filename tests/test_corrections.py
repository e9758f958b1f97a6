"""Corrections to posted vouchers, and the aliases in force at any time (invented companies)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from sheet_fixtures import HEADER, customers, invoice, sheet_rows
from vatbook.books import Books
from vatbook.jobs.corrections import voucher_corrections
from vatbook.jobs.masters import customer_alias_intervals, customer_versions, master_as_of
from vatbook.operators import matching
from vatbook.sources.tables import SCHEMAS

DAY = lambda n: dt.datetime(2026, 4, n, 9)


def _sheet(*invoices):
    return [(["本月开出专票"], [None]), (HEADER, [None] * 8), *invoices]


def _write(spark, folder, **tables):
    for name, schema in SCHEMAS.items():
        table = tables.get(name, [])
        table = spark.createDataFrame(table, schema) if isinstance(table, list) else table
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_reason(spark, tmp_path):
    line = lambda name, gross: invoice(name, "1", gross, gross, "0")
    first = _sheet(line("甲公司", "100"), line("乙", "200"), line("丁商店", "50"), line("戊公司", "70"), line("不变", "5"))
    second = _sheet(line("甲公司", "100"), line("乙", "250"), line("戊公司", "70"), line("己公司", "10"), line("不变", "5"))
    headerless = [(["本月开出专票"], [None]), line("甲公司", "100")]
    sheets = [sheet_rows(spark, first, loaded_at=DAY(1)), sheet_rows(spark, second, loaded_at=DAY(9)),
              sheet_rows(spark, first, "late", loaded_at=DAY(9)),      # no sheet yet when it was closed
              sheet_rows(spark, headerless, "broken", loaded_at=DAY(1)),
              sheet_rows(spark, first, "broken", loaded_at=DAY(9)),
              sheet_rows(spark, first, "spoilt", loaded_at=DAY(1)), sheet_rows(spark, headerless, "spoilt", loaded_at=DAY(9)),
              sheet_rows(spark, first, "same", loaded_at=DAY(5))]
    rows = sheets[0]
    for sheet in sheets[1:]:
        rows = rows.unionByName(sheet)
    books = ["B1", "late", "broken", "spoilt", "same"]
    requests = [(i, book, 2026, 3, 1, None, "posting", DAY(5)) for i, book in enumerate(books)]
    requests += [(10, "B1", 2026, 3, 1, None, "posting", DAY(3)), (11, "B1", 2026, 13, 1, None, "posting", DAY(5))]
    edits = [(1, "customer", "009", "戊公司", None, None, DAY(7), DAY(7)), (2, "customer", "001", "甲公司", "甲", "不变", DAY(5), DAY(8))]
    base = _write(spark, tmp_path, sheet_rows=rows, customer_master=customers(spark), close_requests=requests, record_edits=edits)
    found = {(r.request_id, r.party_name): r for r in voucher_corrections(spark, base).collect()}
    assert {k: r.reason for k, r in found.items() if k[0] == 0} == {
        (0, "乙"): "amount", (0, "丁商店"): "removed", (0, "戊公司"): "code", (0, "己公司"): "added"}
    other = {k: r.reason for k, r in found.items() if k[0] != 0}
    names = ("甲公司", "乙", "丁商店", "戊公司", "不变")
    assert other == {**{(3, name): "removed" for name in names}, (4, "戊公司"): "code"}
    changed, code, added = found[0, "乙"], found[0, "戊公司"], found[0, "己公司"]
    assert (changed.then_gross, changed.now_gross, changed.then_code, changed.now_code) == (D(200), D(250), "002", "002")
    assert (code.then_code, code.now_code, code.then_gross, code.now_gross) == (None, "009", D(70), D(70))
    assert (added.then_gross, added.then_invoice_count, added.now_invoice_count) == (None, None, 1)


def test_aliases_at_any_time_equal_those_of_the_master_then(spark, odd_dir):
    books = Books(spark, odd_dir)
    versions = customer_versions(books).select("name", "short_name", "parent_name", "valid_from").collect()
    names = sorted({r[i] for r in versions for i in range(3)} - {None})
    times = sorted({r.valid_from for r in versions} - {None})
    times = [times[0] - dt.timedelta(days=1), times[0], times[len(times) // 2], times[-1]]
    lines = spark.createDataFrame([(n, t) for n in names for t in [*times, None]], "party_name string, at timestamp_ntz")
    got = {(r.party_name, r.at): r.customer_code
           for r in matching.resolve_as_of(lines, customer_alias_intervals(books), "at").collect()}
    places = _places(books)
    for at in [*times, None]:
        master = master_as_of(spark, odd_dir, at or dt.datetime(2100, 1, 1)).join(places, "code")
        expected = {r.alias: r.code for r in matching.customer_aliases(master).collect()}
        assert {n: got[n, at] for n in names} == {n: expected.get(n) for n in names}


def _places(books):
    """Places by a plain sort: the given customers, then the others by their first import row or edit."""
    from vatbook.operators import masters as M

    imports = M.with_kind(books.table("customer_imports"), "customer")
    applied = M.applied_rows(M.cleanse(imports), M.batch_times(imports)).select("code", "batch_at", "batch_id", "src_row").collect()
    edits = books.table("record_edits").filter("kind = 'customer'").collect()
    events = sorted([(r.batch_at, 1, r.batch_id, r.src_row, r.code) for r in applied]
                    + [(r.saved_at, 2, "", r.edit_id, r.code) for r in edits])
    codes = [r.code for r in books.table("customer_master").orderBy("seq").collect()]
    codes = list(dict.fromkeys([*codes, *(e[-1] for e in events)]))
    return books.spark.createDataFrame(list(zip(codes, range(len(codes)))), "code string, seq long")


def test_history_keeps_the_last_of_several_changes_at_one_instant(spark):
    from vatbook.operators import masters as M

    master = M.with_kind(customers(spark), "customer")
    edits = spark.createDataFrame([(1, "customer", "001", "一", "", "", DAY(1), DAY(1)), (2, "customer", "001", "二", "", "", DAY(1), DAY(1)),
                                   (3, "customer", "002", "三", "", "", DAY(1), DAY(1)),
                                   (4, "customer", "002", "乙有限公司", "乙", "", DAY(1), DAY(1))], SCHEMAS["record_edits"])
    imports = M.with_kind(spark.createDataFrame([], SCHEMAS["customer_imports"]), "customer")
    changes = M.batch_changes(master, M.applied_rows(M.cleanse(imports), M.batch_times(imports)))
    versions = M.history(master.drop("kind"), changes, edits).filter(F.col("code").isin("001", "002"))
    got = sorted((r.code, r.name, str(r.valid_from), r.is_current) for r in versions.collect())
    assert got == [("001", "二", str(DAY(1)), True), ("001", "甲公司", "None", False), ("002", "乙有限公司", "None", True)]
