"""Canonical spelling of record names.

A canonical name is the raw name in Unicode NFC, with Unicode white space cut
from both ends, lower-cased by the Unicode default mapping.  Spark SQL has no
Unicode normalisation, so this one step runs as an Arrow-batched pandas UDF;
names repeat heavily, so each worker memoises the spellings it has seen.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Code points with the Unicode White_Space property.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


@lru_cache(maxsize=1 << 16)
def canonicalize(name: str) -> str:
    """NFC, white space trimmed at both ends, then lower case."""
    return unicodedata.normalize("NFC", name).strip(UNICODE_WHITE_SPACE).lower()


def _canonical_series(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else canonicalize(s))


@F.pandas_udf(T.StringType())
def canonical_name_udf(names: pd.Series) -> pd.Series:
    return _canonical_series(names)


def canonical_name(name: Column) -> Column:
    return canonical_name_udf(name)


def canonical_names(df: DataFrame, name_col: str = "name", out_col: str = "canonical_name") -> DataFrame:
    """Add ``out_col`` holding the canonical form of ``name_col`` (null stays null)."""
    return df.withColumn(out_col, canonical_name(F.col(name_col)))
