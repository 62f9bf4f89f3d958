"""Shared steps of the jobs: loading the cleaned directory and storing results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dirsift.operators import profile
from dirsift.operators.clean import DIRECTORY_COLUMNS, clean_directory
from dirsift.session import materialize, run_dir
from dirsift.sources.tables import read_table


def cleaned_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outlets table with tokens nulled, values trimmed and empty rows dropped."""
    raw = read_table(spark, base_dir, "outlets")
    return clean_directory(raw, key="row_id", data_columns=DIRECTORY_COLUMNS)


def stored_directory(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The cleaned directory and the places that questions can name, stored because answering reads them several times."""
    directory = materialize(cleaned_directory(spark, base_dir), "directory")
    return directory, materialize(profile.term_dictionary(directory), "dictionary")


def store_table(df: DataFrame, spark: SparkSession, job: str, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet in a fresh run folder and return the stored table."""
    path = f"{run_dir(spark, job)}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)
