"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])
# Rows that a Python function gets and returns at a time, so that workers stay small.
SLICE = 256


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of driver-side rows, built as a constant expression inside the plan.

    Use it for planning data of bounded size only (probe bins, masks).
    """
    names = [part.split()[0] for part in schema.split(",")]
    text = json.dumps([dict(zip(names, row, strict=True)) for row in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{schema}>>")))


def hex_digits(value: Column, digits: int) -> Column:
    """The first ``digits`` hexadecimal digits of a 64-bit integer, in unsigned order."""
    return F.substring(F.lpad(F.hex(value), 16, "0"), 1, digits)


def own_columns(df: DataFrame, **columns: str) -> DataFrame:
    """Only the named input columns, under the names the operator works with.

    Dropping the rest first keeps extra columns from clashing with the
    operator's own names and keeps them out of every shuffle.
    """
    return df.select(*[df[source].alias(name) for name, source in columns.items()])


def _share_package(spark: SparkSession) -> None:
    """Lets Python workers on the client's machine import this package from where the client has it."""
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if PACKAGE_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [PACKAGE_ROOT, *paths]))


def map_slices(df: DataFrame, function: Callable[[pd.DataFrame], pd.DataFrame], **columns: pa.DataType) -> DataFrame:
    """``function`` applied to a few rows at a time; ``columns`` names and types what it returns.

    Unlike a pandas UDF, whose result has as many rows as Spark's whole batch, this
    holds the results of one slice only: whole texts and their tokens can be large.
    """
    schema = pa.schema(columns.items())
    _share_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                # Integers beside nulls stay integers; as floats, large ids would run into each other.
                found = function(batch.slice(start, SLICE).to_pandas(integer_object_nulls=True))
                yield pa.RecordBatch.from_pandas(found, schema, preserve_index=False)

    return df.mapInArrow(run, from_arrow_schema(schema))


def broadcast_up_to(df: DataFrame, rows: int, lists: str | None = None) -> DataFrame:
    """``df`` marked for broadcast if it has ``rows`` rows at most; else left to a shuffled join.

    Counts ``df``, so pass a written table. Its rows should be narrow; if they hold an
    array, name it in ``lists``, and its elements count instead.
    """
    size = df.agg(F.sum(F.size(lists))).first()[0] if lists else df.count()
    return F.broadcast(df) if (size or 0) <= rows else df


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as join what the links (a, b) join: each value with the least of its group."""
    values, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    label = np.arange(len(values))
    while True:
        before = label.copy()
        least = np.minimum(label[x], label[y])
        np.minimum.at(label, x, least)
        np.minimum.at(label, y, least)
        label = label[label]
        if (label == before).all():
            joined = label != np.arange(len(values))
            return values[joined], values[label[joined]]
