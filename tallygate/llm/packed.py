"""Pack small records for shuffling as one row per group, with a binary column for each field.

With one row per word, row overhead would exceed the payload.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa

from tallygate.llm.arrays import binary_array, to_byte_buffer, runs

Records = dict[str, np.ndarray]
Fields = Mapping[str, type]

# Number of records a task buffers before combining and emitting them.
CHUNK_RECORDS = 2**20


def schema(fields: Fields) -> str:
    """Return the DDL schema for packed rows."""
    return ", ".join(["group long", *(f"{name} binary" for name in fields)])


def take(records: Records, indexer: np.ndarray) -> Records:
    """Select records by index array or boolean mask."""
    return {name: values[indexer] for name, values in records.items()}


def pack(records: Records, fields: Fields) -> pa.RecordBatch:
    """Pack records into one row per `group` value, preserving their order within each group."""
    sort_order = np.argsort(records["group"], kind="stable")
    groups = records["group"][sort_order].astype(np.int64)
    starts, _ = runs(groups)
    offsets = np.append(starts, len(sort_order))
    columns = {
        name: binary_array(records[name][sort_order].astype(dtype, copy=False), offsets)
        for name, dtype in fields.items()
    }
    return pa.record_batch({"group": groups[starts], **columns})


def unpack(batch: pa.RecordBatch, fields: Fields) -> Records:
    """Decode a batch of packed rows into records."""
    return {
        name: to_byte_buffer(batch[name])[0].copy().view(dtype)
        for name, dtype in fields.items()
    }


def concatenate(parts: list[Records]) -> Records:
    """Concatenate record sets field by field."""
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def coalesce_records(parts: Iterable[Records]) -> Iterator[Records]:
    """Buffer record sets into chunks large enough to aggregate efficiently."""
    buffer, record_count = [], 0
    for part in parts:
        buffer.append(part)
        record_count += len(next(iter(part.values())))
        if record_count >= CHUNK_RECORDS:
            chunk = concatenate(buffer)
            buffer = []
            record_count = 0
            yield chunk
    if record_count:
        yield concatenate(buffer)


def reduce_batches(
    batches: Iterable[pa.RecordBatch],
    fields: Fields,
    combine: Callable[[Records], Records],
) -> Records:
    """Aggregate a group's records incrementally so that duplicates do not accumulate in memory."""
    combined = []
    for chunk in coalesce_records(unpack(batch, fields) for batch in batches):
        combined = [combine(concatenate([*combined, chunk]))]
    return combined[0]
