"""Publish results so that readers see one whole version or the next, never a mix.

Every version has a folder of its own.  A small file that names the folder is
written last; its appearance is the switch.  A run that dies midway leaves a
folder that nothing names.  Earlier versions stay, for readers that still use
them and for going back.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _versions(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema("number long, folder string").parquet(f"{root.rstrip('/')}/_versions/*")
    except AnalysisException:
        return None  # nothing has been published


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the version published last below ``root``, or None."""
    found = _versions(spark, root)
    last = found.orderBy(F.desc("number")).first() if found is not None else None
    return f"{root.rstrip('/')}/{last['folder']}" if last else None


def publish(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, then make it the current version of ``root``.  Returns the folder.

    Two runs that publish at the same time cannot take the same number: the
    later one fails and changes nothing.
    """
    root, folder = root.rstrip("/"), f"version-{uuid.uuid4().hex}"
    found = _versions(spark, root)
    number = 1 + ((found.agg(F.max("number")).first()[0] or 0) if found is not None else 0)
    write(f"{root}/{folder}")
    spark.createDataFrame([(number, folder)], "number long, folder string").coalesce(1).write.parquet(f"{root}/_versions/{number:09d}")
    return f"{root}/{folder}"


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the current version of ``root``."""
    folder = current_version(spark, root)
    if folder is None:
        raise ValueError(f"nothing has been published in {root}")
    return spark.read.parquet(f"{folder}/{name}")
