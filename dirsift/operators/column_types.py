"""The types of columns that are known by name alone, found in one pass over all rows.

What each value could be is counted per column.  The counts of parts of the data
add up, so the summary is a plain grouped aggregation, however many files the
rows come from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A number without leading zeros, so that codes such as 00412 stay text.
WHOLE = r"^(-?(?:0|[1-9][0-9]*))"


def fits_type(value: Column) -> dict[str, Column]:
    """Whether a text is a value of each type, the strictest type first."""
    whole = F.regexp_extract(value, WHOLE, 1).try_cast("long").isNotNull()
    return {"bigint": whole & value.rlike(WHOLE + r"\z"), "double": whole & value.rlike(WHOLE + r"(?:\.[0-9]+)?\z"),
            "boolean": F.lower(value).isin("true", "false")}


def column_types(cells: DataFrame) -> DataFrame:
    """Type and number of values of every column.

    ``cells`` has ``column_name`` and ``value``, with a null value where a column has
    none.  ``data_type`` is the first of bigint, double and boolean that fits all
    values, else string, also for a column without values.
    """
    fits = fits_type(F.col("value"))
    counts = cells.groupBy("column_name").agg(
        F.count("value").alias("n_values"), *(F.count_if(fit).alias(f"n_{name}") for name, fit in fits.items()))
    data_type = F.coalesce(*(F.when((F.col("n_values") > 0) & (F.col(f"n_{name}") == F.col("n_values")), F.lit(name)) for name in fits),
                           F.lit("string"))
    return counts.select("column_name", data_type.alias("data_type"), "n_values")
