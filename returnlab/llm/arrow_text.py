"""Text columns of Arrow batches as byte arrays, and word hashes computed over them.

Tasks see their rows as Arrow batches; the helpers here work on the batch's own
byte buffer with numpy, in blocks of a few megabytes, so memory stays bounded
whatever the batch or the document size.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BLOCK_BYTES = 4 << 20

#: ASCII white space: space and \x09-\x0D.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all rows, n + 1 row offsets); a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def bound_batches(spark: SparkSession) -> None:
    """Have Spark hand texts to Python in batches of about a block, instead of 10,000 rows of any length.
    A batch lies in memory several times, in the executor and in its worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BLOCK_BYTES))


def give_back_memory() -> None:
    """Return freed memory to the machine. Python workers outlive their tasks, so what a
    job no longer uses would otherwise be missing in the next one."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it, other C libraries do without
    if trim is not None:
        trim(0)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def blocks(data: np.ndarray, offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut the bytes into ranges of about ``size`` that end at a row's end or,
    within a longer row, at white space."""
    a, n = 0, len(data)
    while a < n:
        b = min(n, a + size)
        if b < n:
            row = np.searchsorted(offsets, b, "right")
            if offsets[row - 1] > a:
                b = int(offsets[row - 1])
            else:
                spaces = np.flatnonzero(SPACE[data[b:min(b + size, int(offsets[row]))]])
                b = b + int(spaces[0]) if len(spaces) else int(offsets[row])
        yield a, b
        a = b


def word_hashes(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, 64-bit hash) of every word in order. Words are the longest runs of
    bytes that ``in_word`` allows after A-Z are lower-cased; they never cross rows."""
    rows, hashes = [], []
    for a, b in blocks(data, offsets):
        part = LOWER[data[a:b]]
        word = in_word[part]
        starts = word.copy()
        starts[1:] &= ~word[:-1]
        inner = offsets[np.searchsorted(offsets, a, "left"):np.searchsorted(offsets, b, "left")] - a
        starts[inner] = word[inner]
        first = np.flatnonzero(starts)
        if not len(first):
            continue
        begun = np.zeros(len(part), np.int64)
        begun[first] = first
        place = np.arange(len(part)) - np.maximum.accumulate(begun)
        place[~word] = 0
        power = np.full(int(place.max()) + 1, _STEP)
        power[0] = 1
        values = _BYTE_VALUES[part] * np.multiply.accumulate(power)[place]
        values[~word] = 0
        hashes.append(mix(np.add.reduceat(values, first)))
        rows.append(np.searchsorted(offsets, first + a, "right") - 1)
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(rows), np.concatenate(hashes)


def list_column(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A list column with ``counts[i]`` of the values in row i."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
