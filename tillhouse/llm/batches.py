"""Apply vectorized functions to a DataFrame in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import find_run_offsets
from tillhouse.scratch import generate_unique_id

# Vectorized processing uses tens of bytes of memory per byte of input text.
BATCH_BYTES = 2 << 20

# Number of elements per slice when summing vectors.
SLICE_CELLS = 4_096

Columns = dict[str, "np.ndarray | pa.Array | list"]


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split rows into contiguous slices whose total size exceeds ``target_size`` by less than their last row."""
    return [
        slice(*ends)
        for ends in pairwise(
            find_run_offsets((np.cumsum(sizes) - sizes) // target_size).tolist()
        )
    ]


def byte_lengths(column: pa.Array) -> np.ndarray:
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], text_col: str, target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` of ``text_col``. Individual values are never split."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch[text_col]), target_bytes):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by ``keys`` so that no group spans two batches. Yield each batch with its group offsets."""

    def find_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return find_run_offsets(*(np.asarray(batch[key]) for key in keys))

    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        offsets = find_group_offsets(batch)[:-1]
        if len(offsets) > 1:
            yield batch[: offsets[-1]], offsets
        pending = [batch[offsets[-1] :]] if len(offsets) else []
    for batch in pending:
        yield batch, find_group_offsets(batch)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields dicts mapping column names to values."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[Column | str],
    func: Callable[..., Columns],
    schema: str,
    target_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing existing columns with the same names.

    ``func`` receives batches of ``input_cols``, with about ``target_bytes`` in the first column, and returns one
    result per row. All other columns stay in the JVM.
    """
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def apply_in_batches(*columns):
        slices = slice_by_size(byte_lengths(columns[0]), target_bytes)
        results = [
            _to_record_batch(func(*(column[rows] for column in columns)), arrow_schema)
            for rows in slices
        ]
        return (
            pa.Table.from_batches(results, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Wrap the UDF in explode() so it is evaluated only once, even if a downstream filter references its output.
    result_col = f"_result_{generate_unique_id()}"
    result_df = df.withColumn(
        result_col,
        F.explode(F.array(F.arrow_udf(apply_in_batches, return_type)(*input_cols))),
    )
    return (
        result_df.drop(*return_type.names)
        .select("*", f"{result_col}.*")
        .drop(result_col)
    )


def sum_partition_vectors(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, Iterator[pa.RecordBatch]], None],
    size: int,
) -> np.ndarray:
    """Sum per-partition vectors of length ``size``, which ``accumulate`` fills in place from each partition's batches.

    Vector slices are reduced in parallel, so only a single vector is collected to the driver.
    """

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        vector = np.zeros(size)
        accumulate(vector, batches)
        starts = [
            start
            for start in range(0, size, SLICE_CELLS)
            if vector[start : start + SLICE_CELLS].any()
        ]
        compressed = [
            _compress_vector(vector[start : start + SLICE_CELLS]) for start in starts
        ]
        yield {"start": starts, "cells": compressed}

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = {}
        for batch in batches:
            for start, compressed in zip(
                batch["start"].to_pylist(), batch["cells"].to_pylist()
            ):
                sums[start] = sums.get(start, 0) + _decompress_vector(compressed)
        yield {
            "start": list(sums),
            "cells": [_compress_vector(slice_sum) for slice_sum in sums.values()],
        }

    schema = "start int, cells binary"
    total = np.zeros(size)
    for start, compressed in map_batches(
        map_batches(df, aggregate_partition, schema).repartition("start"),
        sum_slices,
        schema,
    ).collect():
        total[start : start + SLICE_CELLS] = _decompress_vector(compressed)
    return total


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def _compress_vector(vector: np.ndarray) -> bytes:
    return zstandard.compress(vector.tobytes(), 1)


def _decompress_vector(compressed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed))
