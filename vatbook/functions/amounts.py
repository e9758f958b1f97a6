"""Amount parsing and money display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatbook.functions.text import strip_ascii

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

# A plain decimal number that fits MONEY: up to 16 digits before the point, also after rounding to cents.
NUMBER_PATTERN = r"^-?0*(?!9{16}\.99[5-9])[0-9]{1,16}(\.[0-9]+)?$"


def parse_amount(cell: Column) -> Column:
    """A cell's number rounded half-up to cents; null for null, non-numeric text and numbers too large for MONEY."""
    text = strip_ascii(cell)
    wide = text.try_cast(T.DecimalType(38, 16))
    return F.when(text.rlike(NUMBER_PATTERN), F.round(wide, 2).try_cast(MONEY))


def parse_trimmed(text: Column) -> Column:
    """Cents of text already stripped of ASCII white space and checked to be a number."""
    return F.round(text.try_cast(T.DecimalType(38, 16)), 2).try_cast(MONEY)


def money_sum(c: Column) -> Column:
    """Sum of cents that skips nulls and is 0 when there is no value."""
    return F.coalesce(F.sum(c), F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def money_text(c: Column) -> Column:
    """Thousands separators and exactly two decimals, e.g. 1,234,567.80 or -6.50."""
    return F.format_number(c, 2)
