"""Unicode normalization (NFC), which Spark SQL has no built-in for.

A small Arrow-batched pandas UDF over one text column.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc(texts: pd.Series) -> pd.Series:
    return texts.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def nfc(col: Column) -> Column:
    return _nfc(col)
