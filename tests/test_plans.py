"""Physical plan shapes: equi-joins only, no Python in the ledger path, pushdown and pruning."""

from __future__ import annotations

import pytest

from vatbook.jobs import groups, sheets, vouchers


def _plan(df) -> str:
    """The executed plan after a run (with adaptive execution, only its final plan)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("job", [vouchers.posting_voucher_lines,
                                 ])
def test_no_nested_loop_or_cartesian_join(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("job", [vouchers.posting_voucher_lines])
def test_ledger_path_stays_in_the_jvm(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "PythonUDF" not in plan


def test_invoice_fields_are_looked_up_once_per_row(spark, small_dir):
    plan = _plan(sheets.gross_mismatch_rows(spark, small_dir))
    assert plan.count("Generate inline") == 1
    assert not any("array_position" in line for line in plan.splitlines() if "Filter" in line)


def test_sheets_are_sorted_once(spark, small_dir):
    plan = _plan(groups.group_receivables(spark, small_dir))
    assert plan.count("Sort [book_id#") == 1


def test_repeated_uploads_are_counted_without_sorting_rows(spark, small_dir):
    assert _plan(sheets.repeated_uploads(spark, small_dir)).count("HashAggregate(keys") >= 4
