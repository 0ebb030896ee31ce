"""Text normalization for matching spelling variants of the same name."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def match_key(text: Column) -> Column:
    """Normalize text to uppercase NFC, keeping only alphanumeric tokens separated by single spaces.

    Spark has no built-in Unicode normalization, so that step runs in a pandas UDF. Apply this to
    distinct values rather than to every row.
    """

    @F.pandas_udf("string")
    def normalize_and_uppercase(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC").str.upper()

    return F.trim(
        F.regexp_replace(normalize_and_uppercase(text), r"[^\p{L}\p{Nd}]+", " ")
    )
