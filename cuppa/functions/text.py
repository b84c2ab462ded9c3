"""Text helpers that Spark has no built-in for.

Unicode NFC normalisation is the only one: titles arrive partly in decomposed
form (NFD), so "the same product" must be compared after normalising. It runs
as an Arrow-batched pandas UDF, and callers apply it after a first aggregation
so it sees each distinct title once per task rather than every line.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _nfc_strip(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip(),
                      na_action="ignore")


def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v),
                      na_action="ignore")


# Ship these helpers with each task by value, so executors need not have the
# package installed for the UDFs to run.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

nfc_strip = F.pandas_udf(_nfc_strip, StringType())
nfc = F.pandas_udf(_nfc, StringType())


def normalized_title(c: str | Column) -> Column:
    """NFC-normalised text with outer white space removed (case kept)."""
    return nfc_strip(F.col(c) if isinstance(c, str) else c)
