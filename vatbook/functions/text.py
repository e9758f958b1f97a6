"""Text expressions: white-space stripping, keyword tests and name normalisation."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf

from vatbook.config import SUMMARY_KEYWORDS

# Leading or trailing Unicode white space (space, tab, NBSP, U+3000, ...), JVM regex.
_EDGE_WS = r"(?U)^\s+|\s+$"



def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner white space stays."""
    return F.regexp_replace(c, _EDGE_WS, "")


def strip_ascii(c: Column) -> Column:
    """Remove leading and trailing ASCII white space (space, tab, LF, CR, FF, VT)."""
    return F.trim(c, F.lit(" \t\n\r\f\x0b"))


def has_summary_keyword(c: Column) -> Column:
    """True when the text contains a subtotal, total, statistics or summary keyword."""
    test = c.contains(SUMMARY_KEYWORDS[0])
    for word in SUMMARY_KEYWORDS[1:]:
        test = test | c.contains(word)
    return test


def _norm(text):
    if text is None:
        return None
    return re.sub(r"\s+", "", unicodedata.normalize("NFKC", text))


@pandas_udf(T.StringType())
def folded_name(texts: pd.Series) -> pd.Series:
    """NFKC form (full width folded to plain) with every white-space character removed."""
    return texts.map(_norm)


# Ship this module's functions to Python workers by value, so executors need
# no installed copy of the package to run the UDF.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
