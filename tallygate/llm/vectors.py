"""Sum one fixed-size vector per task through a shuffle, so the driver collects only the total."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallygate.llm import packed
from tallygate.llm.batches import Batches, map_large_groups

_ENTRY_FIELDS = {"place": np.uint16, "value": np.float32}
_BLOCK_SIZE = 2**16

SPARSE_BLOCKS_SCHEMA = packed.schema(_ENTRY_FIELDS)


def to_sparse_blocks(vector: np.ndarray) -> pa.RecordBatch:
    """Pack non-zero entries into blocks, round-robin by index so dense ranges don't cause skew."""
    indices = np.flatnonzero(vector)
    offsets, blocks = np.divmod(indices, _count_blocks(vector))
    return _pack_entries(blocks, offsets, vector.flat[indices])


def total(parts: DataFrame, shape: int | tuple[int, ...]) -> np.ndarray:
    """Sum the arrays of the given shape that were encoded as rows by `to_sparse_blocks`."""
    summed = np.zeros(shape, np.float32)
    for batch in (
        map_large_groups(parts, "group", _sum_block, SPARSE_BLOCKS_SCHEMA)
        .toArrow()
        .to_batches(1)
    ):
        entries = packed.unpack(batch, _ENTRY_FIELDS)
        for block in batch["group"].to_pylist():
            summed.ravel()[block :: _count_blocks(summed)][entries["place"]] = entries[
                "value"
            ]
    return summed


def _count_blocks(vector: np.ndarray) -> int:
    return 1 + vector.size // _BLOCK_SIZE


def _pack_entries(
    blocks: np.ndarray, offsets: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    entries = {"group": blocks.astype(np.uint16), "place": offsets, "value": values}
    return packed.pack(entries, _ENTRY_FIELDS)


def _sum_block(block: int, batches: Batches) -> Batches:
    sums = np.zeros(_BLOCK_SIZE)
    for batch in batches:
        entries = packed.unpack(batch, _ENTRY_FIELDS)
        sums += np.bincount(entries["place"], entries["value"], _BLOCK_SIZE)
    offsets = np.flatnonzero(sums)
    yield _pack_entries(np.full(len(offsets), block), offsets, sums[offsets])
