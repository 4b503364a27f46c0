"""Running Python over the rows of a DataFrame in Arrow batches, and keeping results in shared storage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starmart.session import shared_path

#: Files of joined pieces are closed at ``FILE_PARTS`` parts of about ``PART_BYTES``, so readers can load them whole.
PART_BYTES = 4 << 20
FILE_PARTS = 16

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}


def map_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], columns: dict[str, str],
             batch_rows: int = 500) -> DataFrame:
    """Send each partition's rows through ``function`` and return the tuples it yields.

    ``function`` takes an iterator of row tuples and is called once a
    partition, so it can keep state between rows. ``columns`` gives name and
    type of each output column. Values travel as Arrow, so a null in an
    integer column stays a null. At most ``batch_rows`` output rows are held
    at a time.
    """
    types = [ARROW_TYPES[kind] for kind in columns.values()]
    names = list(columns)

    def values(batches):
        for batch in batches:
            for row in zip(*batch.columns):
                yield tuple(value.as_py() for value in row)

    def run(batches):
        rows = iter(function(values(batches)))
        while chunk := list(islice(rows, batch_rows)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*chunk), types)], names)

    return df.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in columns.items()))


def map_arrays(df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], columns: dict[str, str]) -> DataFrame:
    """As ``map_rows``, but ``function`` yields tuples of equally long numpy arrays, one array per column."""
    types = [ARROW_TYPES[kind] for kind in columns.values()]
    names = list(columns)

    def run(batches):
        rows = (tuple(value.as_py() for value in row) for batch in batches for row in zip(*batch.columns))
        for arrays in function(rows):
            yield pa.RecordBatch.from_arrays([pa.array(a, t) for a, t in zip(arrays, types)], names)

    return df.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in columns.items()))


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs that run inside send at most ``rows`` rows at a time to Python, which saves memory where rows are large."""
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def gathered(pieces: Iterable[bytes], separator: bytes = b"", part_bytes: int = PART_BYTES) -> Iterator[bytes]:
    """Join consecutive pieces into parts of at least ``part_bytes``, the last one aside; no piece is read ahead."""
    held: list[bytes] = []
    size = 0
    for piece in pieces:
        held.append(piece)
        size += len(piece) + len(separator)
        if size >= part_bytes:
            yield separator.join(held)
            held, size = [], 0
    if held:
        yield separator.join(held)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and return it as read back.

    The files outlive lost executors, so later steps never recompute ``df``.
    """
    path = shared_path(df.sparkSession, "llm", name, unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
