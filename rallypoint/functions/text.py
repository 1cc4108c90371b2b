"""Case- and accent-insensitive text, as a database with such a collation compares it.

Folding: strip trailing spaces, canonical decomposition (NFD), drop combining marks,
then full lower-casing. Letters without a decomposition (ø, ł, ß) stay as they are,
which is why no ICU collation of Spark can stand in for it. Spark has no built-in
Unicode normalisation, so this is the one Arrow-batched pandas UDF of the analyses;
callers apply it to distinct values where they can (countries) so that it runs once
per spelling, not once per row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_text(value: str | None) -> str | None:
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value.rstrip(" "))
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()


@F.pandas_udf(T.StringType())
def _fold(values: pd.Series) -> pd.Series:
    return values.map(fold_text, na_action="ignore")


def fold(col: Column | str) -> Column:
    """Folded text of a string column."""
    return _fold(F.col(col) if isinstance(col, str) else col)


def with_folded(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out`` = folded ``column``, folding each distinct value once."""
    distinct = df.select(column).distinct()
    folded = distinct.select(column, fold(column).alias(out))
    return df.join(folded, df[column].eqNullSafe(folded[column]), "left").drop(folded[column])
