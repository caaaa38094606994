from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from returnlab.llm import packing
from returnlab.llm.bpe import read_tokenizer
from returnlab.llm.queries import tokenizer_file
from tests.llm.rows import documents


def test_each_id_lies_in_one_piece(spark):
    texts = ["word " * n for n in (0, 1, 5, 40, 63, 64, 65, 500)] * 20 + [None, ""]
    rows = packing.pack(documents(spark, texts).repartition(3), read_tokenizer(tokenizer_file()), 1, size=64).collect()
    t = Tokenizer.from_file(tokenizer_file())
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4")
        assert len(ids) == r["length"] > 0
        docs[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        want = [*t.encode(text or "", add_special_tokens=False).ids, 1]
        parts = sorted(docs[i], key=lambda p: p[0])
        assert np.concatenate([p[1] for p in parts]).tolist() == want
        assert [p[0] for p in parts] == np.cumsum([0, *(len(p[1]) for p in parts)])[:-1].tolist()
        assert {p[2] for p in parts} == {len(want)}
    for parts in sequences.values():
        parts.sort()
        total = 0
        for offset, length in parts:
            assert offset == total
            total += length
        assert total <= 64 and total & (total - 1) == 0  # no padding


def test_placement_minimises_the_sum_of_squares():
    packer = packing.Packer(8, 0)
    for length in (3, 3, 5, 2, 6, 1, 4, 3, 2, 7):
        counts = packer.count.copy()

        def cost(level):
            after = counts.copy()
            after[level] -= level > 0
            after[level + length] += level + length < 8
            return (after ** 2).sum()

        allowed = [0] + [h for h in range(1, 9 - length) if counts[h]]
        assert cost(packer.level_for(length)) == min(map(cost, allowed))
        packer.add(0, np.zeros(length, np.uint32))


def test_empty_table(spark):
    assert packing.pack(documents(spark, []), read_tokenizer(tokenizer_file()), 1).count() == 0
