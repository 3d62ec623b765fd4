"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from shelflife.session import run_folder
from shelflife.workers import ship_package_code

# Python functions are pickled when a plan is built, so this must come before any operator.
ship_package_code()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in shared storage and read it back.

    This cuts the lineage: lost executors do not cause the work behind ``df``
    to run again, and values such as generated row numbers never change.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give freed memory back to the system; Python workers live on between stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def small_batches(batches: Iterator[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    """A task's batches in pieces of at most ``rows`` rows, so that what is made of them stays small."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch[start : start + rows].reset_index(drop=True)
    release_memory()
