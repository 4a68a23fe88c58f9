"""Text cleaning as native column expressions.

``trim`` only strips ASCII spaces; page text carries newlines, tabs, no-break spaces and
byte-order marks. Cleaning strips all of those from both ends, keeps inner white space and
case, and turns an empty result into NULL. It is idempotent and never lengthens text.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Unicode white space and separators: ASCII white space, every Z-category character and the
# byte-order mark.
WHITE = r"[\s\p{Z}\x{FEFF}]"
#: A letter, combining mark or number.
WORD = r"[\p{L}\p{M}\p{N}]"
# The same characters one by one: trimming a list of them costs a fraction of a pattern search.
WHITE_CHARACTERS = (
    "\t\n\x0b\f\r \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"
)


def strip_text(c: Column) -> Column:
    """Remove Unicode white space at both ends; NULL stays NULL, empty stays empty."""
    return F.btrim(c, F.lit(WHITE_CHARACTERS))


def clean(c: Column) -> Column:
    """Strip Unicode white space at both ends; empty text becomes NULL."""
    text = strip_text(c)
    return F.when(text != "", text)


def clean_text(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Clean the named string columns in place."""
    return df.withColumns({c: clean(F.col(c)) for c in cols})


@F.pandas_udf(StringType())
def fold_case(texts: pd.Series) -> pd.Series:
    """Text in Unicode form NFKC and lower case, so that widths, ligatures and capitals compare equal."""
    return texts.map(lambda t: unicodedata.normalize("NFKC", t).lower(), na_action="ignore")


def words_of(folded: Column) -> Column:
    """The runs of letters, combining marks and numbers, in order, repeats kept; NULL has none."""
    return F.coalesce(F.regexp_extract_all(folded, F.lit(f"({WORD}+)")), F.array().cast("array<string>"))
