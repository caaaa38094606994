"""Packing documents into training sequences by sum-of-squares placement.

Every document is tokenised and ended with an end-of-text id. Whole windows are cut
off long documents; what is left goes, document by document, to the fill level whose
choice makes the sum of squared counts of partly filled windows smallest. An array
holds those counts per level, so the placement never looks at single windows. Windows
that are still partly filled at the end of a task are poured together and cut at window
borders; their remainder becomes sequences whose lengths are powers of two, which need
no padding. Each task packs its own rows, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from returnlab.llm.bpe import codec

SEQUENCE_TOKENS = 2048

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Packer:
    """Places pieces (doc_id, start, ids, doc_tokens) into windows of ``size`` ids."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.next = size, first_sequence
        self.count = np.zeros(size + 1, np.int64)  # partly filled windows by fill level; 0 and size stay 0
        self.windows: dict[int, list[list[tuple]]] = {}
        self.done: list[tuple] = []

    def level_for(self, length: int) -> int:
        """The level to place ``length`` ids on: 0 opens a window."""
        before, after = self.count[:self.size - length + 1], self.count[length:]
        growth = 2 * (after - before) + 2
        growth[0] -= 1
        growth[-1] -= 1
        growth[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return len(growth) - 1 - int(np.argmin(growth[::-1]))

    def close(self, pieces: list[tuple]) -> None:
        at = 0
        for doc_id, start, ids, total in pieces:
            self.done.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), total, self.next, at))
            at += len(ids)
        self.next += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.size
        for a in range(0, whole, self.size):
            self.close([(doc_id, a, ids[a:a + self.size], len(ids))])
        length = len(ids) - whole
        if not length:
            return
        level = self.level_for(length)
        window = self.windows[level].pop() if level else []
        window.append((doc_id, whole, ids[whole:].copy(), len(ids)))
        if level:
            self.count[level] -= 1
        if level + length == self.size:
            self.close(window)
        else:
            self.count[level + length] += 1
            self.windows.setdefault(level + length, []).append(window)

    def pour(self) -> None:
        """Empty all partly filled windows into full ones, and the rest into sequences of power-of-two lengths."""
        pieces = [p for level in sorted(self.windows, reverse=True) for w in self.windows[level] for p in w]
        left = sum(len(p[2]) for p in pieces)
        room, filled = 0, []
        for doc_id, start, ids, total in pieces:
            while len(ids):
                if not room:
                    room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
                part = ids[:room]
                filled.append((doc_id, start, part, total))
                ids, start, room, left = ids[len(part):], start + len(part), room - len(part), left - len(part)
                if not room:
                    self.close(filled)
                    filled = []
        self.count[:] = 0
        self.windows = {}

    def take(self) -> list[tuple]:
        done, self.done = self.done, []
        return done


def pack(docs: DataFrame, tokenizer_json: str, end_id: int, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents with their places in sequences: doc_id, start (ids of the
    document before the piece), length, ids (little-endian, 32 bits each), doc_tokens,
    sequence_id and offset in the sequence.

    A null or empty text is its end id alone. Repeated rows are packed as often as they
    occur. Sequences hold at most ``size`` ids; all but a few per task are full, and those
    few have a power of two.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, TaskContext.get().partitionId() << 40)

        def packed() -> pa.RecordBatch:
            rows = packer.take()
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows)) or [[]] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [x.split()[0] for x in PIECES.split(", ")])

        for batch in batches:
            for a in range(0, batch.num_rows, 1000):
                part = batch.slice(a, 1000)
                ids, offsets = codec(tokenizer_json).encode(part.column(1))
                for doc_id, x, y in zip(part.column(0).to_pylist(), offsets[:-1], offsets[1:]):
                    packer.add(doc_id, np.append(ids[x:y], np.uint32(end_id)))
                yield packed()
        packer.pour()
        yield packed()
        codec(tokenizer_json).release()

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)
