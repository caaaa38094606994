"""Byte-pair encoding and decoding of whole texts, by forced boundaries.

Two neighbouring bytes that no vocabulary token contains can never be merged, so
a text may be cut between them. Where the tokenizer's word pattern ends a word
there too, the pieces encode independently and their ids just follow each other.
Short pieces repeat all the time: each distinct piece is encoded once per worker
and its ids are reused, and a document of any length is handled in bounded blocks.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from returnlab.llm.arrow_text import SPACE, blocks, give_back_memory, text_bytes

#: Distinct pieces a worker remembers before it starts afresh.
MAX_PIECES = 200_000

#: Words per call of the tokenizer library.
CALL_WORDS = 20_000

#: Bytes encoded at a time: every byte may be a piece, with several numbers for each.
BLOCK_BYTES = 2 << 20

#: Latin-1 letters: words of these are single words for the tokenizer, whatever their case.
_LETTERS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, which jobs ship to their tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _byte_of() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one visible character: printable
    bytes as themselves, the others as the characters from U+0100 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def forced_cuts(tokenizer_json: str) -> np.ndarray:
    """For each pair of bytes (first * 256 + second), whether a text is surely cut between them.

    A pair qualifies when no vocabulary token holds it and the word pattern
    separates it: white space on one side, or two ASCII characters of different
    kinds (letter, digit, other). Pairs with other bytes are left whole, because
    Unicode normalisation may join them, and so are those behind an apostrophe,
    which the pattern may attach to the letters after it.
    """
    spec = json.loads(tokenizer_json)
    suffix, byte = spec["model"].get("end_of_word_suffix") or "", _byte_of()
    tokens = [[byte[c] for c in (t[:-len(suffix)] if suffix and t.endswith(suffix) else t)] for t in spec["model"]["vocab"]
              if all(c in byte for c in t)]
    tokens += [list(t["content"].encode()) for t in spec.get("added_tokens", [])]
    joined = np.zeros((256, 256), bool)
    for t in tokens:
        joined[t[:-1], t[1:]] = True
    low = np.arange(256)
    low[65:91] += 32
    low[SPACE] = 32
    kind = np.full(256, 3)
    kind[:128] = 2
    kind[48:58], kind[65:91], kind[97:123] = 1, 0, 0
    a, b = kind[:, None], kind[None, :]
    apart = (a < 3) & (b < 3) & ((a != b) | (a == 1))
    apart[ord("'")] = False
    apart |= SPACE[:, None] | SPACE[None, :]
    return (apart & ~joined[low][:, low]).reshape(-1)


class Codec:
    """Encodes and decodes Arrow text columns with one tokenizer."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cuts = forced_cuts(tokenizer_json)
        self._forget()
        # The same merges behind a plain split at spaces: encodes lower-case words side by side.
        spec = json.loads(tokenizer_json)
        plain = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, {
            "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
        self.plain = Tokenizer.from_str(json.dumps(spec | {"normalizer": None, "pre_tokenizer": plain, "added_tokens": []}))
        self.suffix = '"Lowercase"' in json.dumps(spec["normalizer"]) and spec["model"].get("end_of_word_suffix")
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.words = pa.array([" " + (self.tokenizer.id_to_token(i) or "") for i in range(size)], pa.large_string())
        self.ends_word = np.array([bool(self.suffix) and str(w).endswith(self.suffix) for w in self.words.to_pylist()])
        self.joins_with_spaces = spec.get("decoder") is None

    def _forget(self) -> None:
        self.slot: dict[bytes, int] = {}
        self.ids, self.at = np.zeros(0, np.uint32), np.zeros(1, np.int32)

    def release(self) -> None:
        """Forget remembered pieces at the end of a task."""
        self._forget()
        give_back_memory()

    def _slots(self, pieces: list[bytes]) -> np.ndarray:
        new = [p for p in pieces if p not in self.slot]
        if len(self.slot) + len(new) > MAX_PIECES:
            self._forget()
            new = pieces
        added_ids, added_at = [self.ids], [self.at]
        texts = [p.decode() for p in new]
        words = [bool(self.suffix and _LETTERS(t)) for t in texts]
        for kind, encode in ((True, self._encode_words), (False, self._encode_any)):
            chosen = [i for i, w in enumerate(words) if w is kind]
            for i in range(0, len(chosen), CALL_WORDS):
                part = chosen[i:i + CALL_WORDS]
                ids, counts = encode([texts[k] for k in part])
                self.slot.update(zip([new[k] for k in part], range(len(self.slot), len(self.slot) + len(part))))
                added_ids.append(ids)
                added_at.append(added_at[-1][-1:] + np.cumsum(counts, dtype=np.int32))
        self.ids, self.at = np.concatenate(added_ids), np.concatenate(added_at)
        return np.fromiter(map(self.slot.__getitem__, pieces), np.int32, len(pieces))

    def _encode_any(self, texts: list[str]) -> tuple[np.ndarray, list[int]]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.uint32), [len(ids) for ids in found]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(self.plain.encode_batch_fast([" ".join(words).lower()], add_special_tokens=False)[0].ids, np.uint32)
        return ids, np.diff(np.r_[-1, np.flatnonzero(self.ends_word[ids])])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all rows, n + 1 row offsets into them); a null text is empty."""
        data, offsets = text_bytes(column)
        ids, counts = [], np.zeros(len(offsets) - 1, np.int64)
        for a, b in blocks(data, offsets, BLOCK_BYTES):
            part = data[a:b]
            cut = np.ones(len(part), bool)
            np.take(self.cuts, part[:-1].astype(np.uint16) << np.uint16(8) | part[1:], out=cut[1:], mode="clip")
            cut[offsets[np.searchsorted(offsets, a, "left"):np.searchsorted(offsets, b, "left")] - a] = True
            starts = np.flatnonzero(cut).astype(np.int32)
            bounds = np.r_[starts, np.int32(len(part))].astype(np.int32)
            pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(part)])
            text = ~SPACE[part[starts]]
            pieces, starts = pieces.filter(pa.array(text)).dictionary_encode(), starts[text]
            if not len(starts):
                continue
            slots = np.take(self._slots(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()), pieces.indices.to_numpy())
            first = np.take(self.at, slots)
            n = np.take(self.at, slots + 1) - first
            ends = np.cumsum(n, dtype=np.int32)
            ids.append(np.take(self.ids, np.arange(ends[-1], dtype=np.int32) + np.repeat(first - ends + n, n)))
            counts += np.bincount(np.searchsorted(offsets, starts.astype(np.int64) + a, "right") - 1, n, len(counts)).astype(np.int64)
        return np.concatenate(ids) if ids else np.zeros(0, np.uint32), np.r_[0, np.cumsum(counts)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> Iterator[str]:
        """The text of each row's ids, special tokens included."""
        if not self.joins_with_spaces:
            yield from self.tokenizer.decode_batch([ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])], skip_special_tokens=False)
            return
        for a, b in zip(offsets[:-1], offsets[1:]):
            taken = self.words.take(pa.array(ids[a:b]))
            _, at, data = taken.buffers()
            end = int(np.frombuffer(at, np.int64)[len(taken)]) if len(taken) else 0
            yield bytes(data[1:end]).decode() if end else ""


@functools.lru_cache(maxsize=2)
def codec(tokenizer_json: str) -> Codec:
    """One codec per worker process and tokenizer."""
    return Codec(tokenizer_json)


def _map(docs: DataFrame, columns: tuple[str, str], out: str, tokenizer_json: str, rows: Callable[[pa.RecordBatch], dict]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(rows(batch))
        codec(tokenizer_json).release()

    return docs.select(*columns).mapInArrow(run, out)


def encode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """doc_id and token ids of every document's whole text; a null text has no ids."""
    def rows(batch: pa.RecordBatch) -> dict:
        ids, offsets = codec(tokenizer_json).encode(batch.column(1))
        return {"doc_id": batch.column(0), "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))}

    return _map(docs, ("doc_id", "text"), "doc_id long, ids array<int>", tokenizer_json, rows)


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """doc_id and the text that each document's ids stand for; null ids give an empty text."""
    def rows(batch: pa.RecordBatch) -> dict:
        lists = batch.column(1)
        counts = np.array([0 if n is None else n for n in pa.compute.list_value_length(lists).to_pylist()], np.int64)
        ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.uint32)
        return {"doc_id": batch.column(0), "text": pa.array(codec(tokenizer_json).decode(ids, np.r_[0, np.cumsum(counts)]), pa.string())}

    return _map(encoded, ("doc_id", "ids"), "doc_id long, text string", tokenizer_json, rows)


def round_trip_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode every whole text, decode its ids again, and return the number of ids
    and SHA-256 digests of the ids (little-endian, 32 bits each) and of the decoded
    text, one row per row of ``docs``. Comparing digests shows whether two runs or
    two tokenizer versions agree without storing the ids."""
    def rows(batch: pa.RecordBatch) -> dict:
        c = codec(tokenizer_json)
        ids, offsets = c.encode(batch.column(1))
        return {
            "doc_id": batch.column(0), "n_tokens": pa.array(np.diff(offsets)),
            "ids_sha256": [hashlib.sha256(ids[a:b].astype("<u4").tobytes()).hexdigest() for a, b in zip(offsets[:-1], offsets[1:])],
            "decoded_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in c.decode(ids, offsets)],
        }

    return _map(docs, ("doc_id", "text"), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", tokenizer_json, rows)
