"""Run vectorised functions in Spark tasks on size-bounded Arrow batches."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tallygate.llm.arrays import lengths_to_offsets, runs
from tallygate.session import distribute_library

# Text processing uses tens of times the input size in memory, so tasks work in slices of this size.
SLICE_BYTES = 2**20

Batches = Iterator[pa.RecordBatch]


def sanitize_text(text: str | Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    column = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def _iter_slice_ranges(values: pa.Array, slice_size: int) -> Iterator[tuple[int, int]]:
    if pa.types.is_struct(values.type):
        values = values.field(0)
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts, lengths = runs(
        lengths_to_offsets(length_func(values).fill_null(0).to_numpy())[:-1]
        // slice_size
    )
    return zip(starts.tolist(), lengths.tolist())


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_size: int = SLICE_BYTES
) -> Batches:
    """Slice batches to about `slice_size` bytes of `column` each. Values are never split."""
    for batch in batches:
        for start, length in _iter_slice_ranges(batch[column], slice_size):
            yield batch.slice(start, length)


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    slice_size: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of `values` as an Arrow UDF, returning a column of `return_type`.

    `values` must hold strings, lists, or structs whose first field is a string or list.
    """
    distribute_library(SparkSession.active())

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for start, length in _iter_slice_ranges(array, slice_size):
                yield func(array.slice(start, length))

    # Mark the UDF nondeterministic so Spark does not duplicate the call in every filter and field
    # that uses its result.
    return arrow_udf(apply, return_type).asNondeterministic()(values)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow batches."""
    distribute_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Slice batches by the size of their `text` column and apply `func` to each slice."""
    return map_batches(
        df,
        lambda batches: map(func, slice_batches(batches, "text", slice_size)),
        schema,
    )


def _repartition_and_sort(df: DataFrame, key: str, *order: str) -> DataFrame:
    return df.repartition(key).sortWithinPartitions(key, *order)


def map_small_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches of complete groups. The caller must bound the group size."""

    def apply(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = runs(batch[key].to_numpy())[0][-1]
            pending = [batch.slice(last_group_start)]
            if last_group_start:
                yield func(batch.slice(0, last_group_start))
        yield from map(func, pending)

    return map_batches(_repartition_and_sort(df, key), apply, schema)


def map_large_groups(
    df: DataFrame,
    key: str,
    func: Callable[[int, Batches], Batches],
    schema: str,
    order: Iterable[str] = (),
) -> DataFrame:
    """Group by an integer key and stream each group through `func`, sorted by `order`."""

    def split_by_key(batches: Batches) -> Batches:
        for batch in batches:
            for start, length in zip(*runs(batch[key].to_numpy())):
                yield batch.slice(start, length)

    def apply(batches: Batches) -> Batches:
        for key_value, group in itertools.groupby(
            split_by_key(batches), lambda batch: batch[key][0].as_py()
        ):
            yield from func(key_value, group)

    return map_batches(_repartition_and_sort(df, key, *order), apply, schema)
