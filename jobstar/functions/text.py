"""Unicode normalisation of text columns.

Spark SQL has no Unicode normalisation function, so these are Arrow-batched pandas UDFs
calling Python's ``unicodedata``; they run on executors over whole column batches. The
UDFs are built inside functions so that they are shipped to executors by value and need
only the standard library and pandas there, not this package.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _nfc_udf():
    @F.pandas_udf(StringType())
    def nfc_batch(s: pd.Series) -> pd.Series:
        return s.map(lambda v: unicodedata.normalize("NFC", v), na_action="ignore")

    return nfc_batch


def _name_key_udf():
    spaces = re.compile(r"\s+")

    @F.pandas_udf(StringType())
    def name_key_batch(s: pd.Series) -> pd.Series:
        return s.map(lambda v: spaces.sub(" ", unicodedata.normalize("NFKC", v).casefold().strip()),
                     na_action="ignore")

    return name_key_batch


def nfc(c: Column | str) -> Column:
    """Unicode NFC form: composed and decomposed spellings become one text."""
    return _nfc_udf()(F.col(c) if isinstance(c, str) else c)


def name_normal_form(c: Column | str) -> Column:
    """NFKC, case-folded, outer white space removed, inner runs of white space as one space."""
    return _name_key_udf()(F.col(c) if isinstance(c, str) else c)
