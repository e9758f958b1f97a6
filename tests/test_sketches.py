"""Samples, frequent names and similar names against their definitions."""

from __future__ import annotations

import math
import random
from decimal import Decimal as D

from sheet_fixtures import HEADER, invoice, sheet_rows
from vatbook.books import Books
from vatbook.operators import invoices


def test_amounts_too_large_are_listed(spark):
    """Numbers that do not fit an amount reject their row, like texts that are no numbers."""
    nines = "9" * 16
    sheet = [(["本月开出专票"], [None]), (HEADER, [None] * 8), invoice("甲", "1", nines + ".994", "-000" + nines, "0.005"),
             invoice("乙", "1", nines + ".995", "1", "1"), invoice("丙", "1", "1" + "0" * 16, "1", "x")]
    books = Books(spark, "", sheet_rows=sheet_rows(spark, sheet))
    assert [(r.party_name, r.gross, r.net, r.tax) for r in books.details.collect()] == [("甲", D(nines + ".99"), D("-" + nines), D("0.01"))]
    assert sorted((r.row_no, r.field) for r in invoices.rejected_amounts(books.layout).collect()) == [(4, "gross"), (5, "gross"), (5, "tax")]
