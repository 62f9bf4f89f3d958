"""Cleaning of the directory table as exported to CSV.

A value becomes null when it is null or one of the missing-value tokens
(compared before trimming); other values lose white space at both ends; rows
whose data columns are all null are dropped.  The key column is never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dirsift.functions.text import MISSING_TOKENS, null_if_missing, strip_ws

DIRECTORY_COLUMNS = ("s_no", "name", "location", "address", "district", "state", "bank", "pincode")


def missing_to_null(df: DataFrame, columns=None, tokens=MISSING_TOKENS) -> DataFrame:
    """Turn missing-value tokens into nulls in the given (default: all string) columns."""
    cols = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select(*[null_if_missing(c, tokens).alias(c) if c in cols else F.col(c) for c in df.columns])


def trim_strings(df: DataFrame, columns=None) -> DataFrame:
    """Strip white space from both ends of the given (default: all string) columns."""
    cols = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select(*[strip_ws(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def drop_empty_rows(df: DataFrame, data_columns) -> DataFrame:
    """Drop rows whose data columns are all null; an empty string is not null."""
    return df.na.drop(how="all", subset=list(data_columns))


def clean_directory(raw: DataFrame, key: str = "row_id", data_columns=None,
                    tokens=MISSING_TOKENS) -> DataFrame:
    """Clean a raw directory table in one projection and one filter.

    Token mapping and trimming are fused into one expression per column, so the
    whole clean runs inside the scan's generated code with no shuffle.
    """
    cols = list(data_columns) if data_columns is not None else [c for c in raw.columns if c != key]
    exprs = []
    for c in raw.columns:
        if c in cols:
            exprs.append(strip_ws(null_if_missing(c, tokens)).alias(c))
        else:
            exprs.append(F.col(c))
    return drop_empty_rows(raw.select(*exprs), cols)
