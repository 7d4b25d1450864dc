"""Cleaning free text for matching and display.

Unicode composition is the one step Spark SQL has no built-in for, so it runs
as a vectorised (Arrow-batched) pandas function; trimming and white-space
collapsing stay in JVM expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC (composed) form; nulls stay null."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def collapse_spaces(col: Column) -> Column:
    """Trim surrounding white space and turn each inner run into one space."""
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"\s+", " ")


def clean_name(col: Column) -> Column:
    """Composed form, trimmed, inner white space collapsed; blank becomes null.

    Case and accents are kept. Cleaning twice changes nothing, and names that
    differ only in composed versus decomposed accents come out equal.
    """
    return F.nullif(collapse_spaces(nfc(col)), F.lit(""))


def utf8_bytes(col: Column) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(col)
