"""vatbook: monthly VAT invoice close as Spark jobs.

Hand-kept monthly invoice sheets become typed invoice rows, ledgers of
receivables and payables per counterparty, customer resolution against master
data, and double-entry vouchers with control totals, for many companies and
months in one job. Customer and supplier master data are maintained by
set-based upserts.
"""

__all__ = ["config"]
