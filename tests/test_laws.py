"""Laws that hold on any input, checked on the odd tables (nulls, copies, repeated keys)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vatbook.books import Books
from vatbook.config import K
from vatbook.jobs import vouchers
from vatbook.operators import invoices


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return Books(spark, odd_dir)


def test_kept_plus_dropped_equals_data_range(odd):
    rows = invoices.data_rows(odd.layout).count()
    assert odd.details.count() + invoices.dropped_rows(odd.layout).count() == rows


def test_matched_plus_unmatched_equals_ledger(odd):
    assert odd.resolved.count() == odd.receivables.count()
    matched = odd.resolved.filter("matched").count()
    assert matched + odd.unmatched.count() == odd.receivables.count()


def test_voucher_lines_dense_and_balanced_when_gross_is_net_plus_tax(spark, odd_dir, odd):
    lines = odd.posting.groupBy(*K).agg(F.count("*").alias("n"), F.min("line_no").alias("lo"),
                                        F.max("line_no").alias("hi"))
    assert lines.filter("lo != 1 or hi != n").count() == 0
    totals = vouchers.voucher_control_totals(spark, odd_dir)
    gaps = vouchers.unbalanced_vouchers(spark, odd_dir).groupBy(*K).agg(F.sum("gap").alias("g"))
    joined = totals.join(gaps, list(K), "left").withColumn("g", F.coalesce("g", F.lit(0)))
    assert joined.filter("difference != g").count() == 0


def test_results_do_not_depend_on_partitioning(spark, odd_dir, odd):
    shuffled = Books(spark, odd_dir, sheet_rows=odd.sheet_rows.repartition(7, "row_no"))
    assert sorted(map(tuple, shuffled.receivables.collect())) == sorted(map(tuple, odd.receivables.collect()))
