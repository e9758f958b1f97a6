"""Books: the derived tables of one tables folder, each built once per job.

A job that needs several outputs (the close writes details, ledgers, vouchers
and status) shares one lazy plan per derived table instead of rebuilding it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatbook.config import K
from vatbook.operators import invoices, ledgers, matching, sheets, vouchers
from vatbook.session import shared_dir
from vatbook.sources.tables import read_table


class Books:
    """Lazily derived tables over the input tables of one folder."""

    def __init__(self, spark: SparkSession, base: str, sheet_rows: DataFrame | None = None,
                 customer_master: DataFrame | None = None, materialize: bool = False):
        """materialize=True writes the sheets' data rows once to the shared folder (a reliable
        checkpoint), for jobs whose outputs read them through several branches that would
        otherwise each scan and shuffle the sheet rows again."""
        self.spark = spark
        self.base = base
        self._sheet_rows = sheet_rows
        self._customer_master = customer_master
        self._materialize = materialize

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def sheet_rows(self) -> DataFrame:
        return self._sheet_rows if self._sheet_rows is not None else self.table("sheet_rows")

    @cached_property
    def customer_master(self) -> DataFrame:
        if self._customer_master is not None:
            return self._customer_master
        return self.table("customer_master")

    @cached_property
    def effective(self) -> DataFrame:
        return sheets.effective_rows(self.sheet_rows)

    @cached_property
    def layout(self) -> DataFrame:
        return sheets.sheet_layout(self.effective)

    @cached_property
    def data(self) -> DataFrame:
        """Typed data rows of all sheets, with each sheet's bounds on its last row."""
        data = invoices.sheet_data(self.layout)
        if self._materialize:
            shared_dir(self.spark)
            data = data.checkpoint(eager=True)
        return data

    @cached_property
    def periods(self) -> DataFrame:
        """One row per sheet with its bounds; without materialize also with the headers' cells."""
        if self._materialize:
            return self.data.filter("_period_row").select(*K, "period.*")
        return sheets.period_rows(self.layout)

    @cached_property
    def bounds(self) -> DataFrame:
        return sheets.section_bounds(self.periods)

    @cached_property
    def status(self) -> DataFrame:
        return sheets.period_status_columns(self.periods)

    @cached_property
    def ok_periods(self) -> DataFrame:
        return self.status.filter(F.col("period_ok"))

    @cached_property
    def details(self) -> DataFrame:
        if self._materialize:
            return self.data.filter(invoices.is_kept()).drop("reason", "period")
        return invoices.invoice_details(self.layout)

    @cached_property
    def receivables(self) -> DataFrame:
        return ledgers.receivables(self.details)

    @cached_property
    def payables(self) -> DataFrame:
        return ledgers.payables(self.details)

    @cached_property
    def aliases(self) -> DataFrame:
        return matching.customer_aliases(self.customer_master)

    @cached_property
    def resolved(self) -> DataFrame:
        return matching.resolve(self.receivables, self.aliases)

    @cached_property
    def unmatched(self) -> DataFrame:
        return matching.unmatched_customers(self.resolved)

    @cached_property
    def ledgers_with_periods(self) -> DataFrame:
        """Both ledgers and one sentinel row per closable period, from one pass over the sheets."""
        return ledgers.ledgers_with_periods(self.data)

    @cached_property
    def posting(self) -> DataFrame:
        """Posting voucher lines from one pass over the layout (ledger and period sentinels)."""
        rows = matching.resolve(ledgers.receivables_with_periods(self.ledgers_with_periods), self.aliases)
        return vouchers.number_lines(rows.select(
            *vouchers.K, "_sentinel", "party_name", "customer_code", "gross", "net", "tax", "invoice_count"))

    @cached_property
    def draft(self) -> DataFrame:
        return vouchers.draft_lines(self.posting)
