"""Text folding for comparing place names across sources.

Spark has no built-in Unicode normalization, so NFC composition runs in a
vectorized pandas UDF: one Arrow batch per call, a few short strings per
row. Trimming and lower-casing stay built-in expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC form of each text; null stays null."""
    return texts.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)


def fold_area(area: Column) -> Column:
    """Area text in NFC, without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(nfc(area), r"(?U)^\s+|\s+$", ""))
