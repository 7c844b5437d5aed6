"""Helpers for running NumPy code over a DataFrame in chunks of bounded size."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.session import ship_package

# Intermediate arrays are tens of times larger than a chunk. This size keeps them in the CPU cache.
CHUNK_BYTES = 1 << 18

# Each task holds several off-heap copies of an Arrow batch. With one document per row, Spark's
# default batch size uses hundreds of megabytes, so this limit applies unless the user set one.
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000
_CELLS_PER_BLOCK = 1 << 9


@dataclass(frozen=True)
class Annotator:
    """A function that computes `columns` (DDL) from text chunks of about `piece_size` bytes."""

    compute: Callable[[pa.Array], Sequence]
    columns: str
    piece_size: int = CHUNK_BYTES


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to valid UTF-8 text, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of whole rows with about `chunk_size` bytes or items in the last column."""
    for batch in filter(len, batches):
        yield from _cut(batch, chunk_size)
    # Python workers are reused across tasks, so release unused memory before going idle.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def annotate(
    df: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    source: Column | None = None,
    piece_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema_ddl` by applying `compute` to `source` (default: the text).

    Only the source column is sent to Python, and there is no shuffle. `compute` is broadcast once
    per executor, along with any model it references.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)
    broadcast_fn = _broadcast_function(df, compute)

    @F.arrow_udf(schema)
    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(
            (pa.record_batch({"source": array}) for array in arrays), piece_size
        ):
            yield _to_record_batch(
                broadcast_fn.value(chunk["source"]), arrow_schema
            ).to_struct_array()

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it again.
    result = run.asNondeterministic()(sanitize_text() if source is None else source)
    temp_col = f"result_{uuid.uuid4().hex}"
    new_columns = {field: F.col(temp_col)[field] for field in schema.names}
    return df.withColumn(temp_col, result).withColumns(new_columns).drop(temp_col)


def annotate_all(docs: DataFrame, *annotators: Annotator) -> DataFrame:
    """Add the columns of all `annotators`, reading the texts and sending them to Python once."""
    schemas = [
        to_arrow_schema(StructType.fromDDL(annotator.columns))
        for annotator in annotators
    ]
    schema_ddl = ", ".join(annotator.columns for annotator in annotators)
    size = max(annotator.piece_size for annotator in annotators)
    return annotate(
        docs, partial(_compute_all, annotators, schemas), schema_ddl, piece_size=size
    )


def map_chunks(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema_ddl: str,
    piece_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `compute` to each partition and return its batches as a DataFrame with `schema_ddl`.

    Partitions are split by `iter_chunks`, so the largest column of `df` must come last.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)
    broadcast_fn = _broadcast_function(df, compute)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in broadcast_fn.value(iter_chunks(batches, piece_size)):
            yield _to_record_batch(values, arrow_schema)

    return df.mapInArrow(run, schema)


def sum_partition_arrays(
    df: DataFrame,
    accumulate: Callable[[Iterator[pa.RecordBatch], np.ndarray], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Accumulate each partition's chunks into a zero-initialized array, then sum the arrays.

    The arrays are summed block by block on the executors, so the driver collects only one array
    regardless of the number of partitions.
    """
    n_blocks = math.ceil(math.prod(shape) / _CELLS_PER_BLOCK)
    broadcast_fn = _broadcast_function(df, accumulate)
    schema = "block long, cells binary"

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cells = np.zeros((n_blocks, _CELLS_PER_BLOCK))
        broadcast_fn.value(
            iter_chunks(batches, CHUNK_BYTES), _prefix_view(cells, shape)
        )
        if len(nonzero := np.flatnonzero(cells.any(axis=1))):
            yield pa.record_batch(
                {"block": nonzero, "cells": [cells[i].tobytes() for i in nonzero]}
            )

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for block, cells in zip(batch["block"].to_pylist(), batch["cells"]):
                sums[block] = sums.get(block, 0) + np.frombuffer(cells.as_py())
        if sums:
            yield pa.record_batch(
                {"block": list(sums), "cells": list(map(bytes, sums.values()))}
            )

    total = np.zeros((n_blocks, _CELLS_PER_BLOCK))
    partial_sums = df.mapInArrow(aggregate_partition, schema).repartition("block")
    for block, cells in partial_sums.mapInArrow(merge_blocks, schema).collect():
        total[block] = np.frombuffer(cells)
    broadcast_fn.destroy()
    return _prefix_view(total, shape)


def _cut(batch: pa.RecordBatch, chunk_size: int) -> list[pa.RecordBatch]:
    payload = batch.columns[-1]
    length_fn = (
        pc.list_value_length if pa.types.is_nested(payload.type) else pc.binary_length
    )
    ends = np.cumsum(length_fn(payload).fill_null(0).to_numpy(), dtype=np.int64)
    splits = np.flatnonzero(np.diff(ends // chunk_size)) + 1
    return [batch[start:end] for start, end in zip([0, *splits], [*splits, len(batch)])]


def _compute_all(
    annotators: Sequence[Annotator], schemas: Sequence[pa.Schema], texts: pa.Array
) -> list[pa.Array]:
    columns = []
    for annotator, schema in zip(annotators, schemas):
        chunks = _cut(pa.record_batch({"text": texts}), annotator.piece_size)
        results = [
            _to_record_batch(annotator.compute(chunk["text"]), schema)
            for chunk in chunks
        ]
        columns += pa.concat_batches(results).columns
    return columns


def _broadcast_function(df: DataFrame, function: Callable) -> Broadcast:
    """Ship the package, set the Arrow batch size if unset, and broadcast `function`."""
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    return spark.sparkContext.broadcast(function)


def _prefix_view(cells: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
    return cells.reshape(-1)[: math.prod(shape)].reshape(shape)


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
        for values, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
