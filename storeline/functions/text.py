"""Text helpers Spark has no built-in for, as Arrow-batched pandas UDFs."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE = " \t\r\n"


@F.pandas_udf(T.StringType())
def place_key(s: pd.Series) -> pd.Series:
    """A place name without surrounding white space, in Unicode NFC, lower-cased by Unicode rules."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v.strip(_SPACE)).lower(),
                 na_action="ignore")
