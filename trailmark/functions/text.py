"""Search-text folding."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _fold(text: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", text).lower().split())


@F.pandas_udf(StringType())
def fold_search_text(texts: pd.Series) -> pd.Series:
    """NFKC form, Unicode default lower case, trimmed, inner white space runs
    made one space (no-break spaces included).  Null stays null."""
    return texts.map(_fold, na_action="ignore")
