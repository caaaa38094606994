import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from returnlab.llm import bpe
from returnlab.llm.queries import tokenizer_file
from tests.llm.rows import documents

ODD = ["", None, " \n\t ", "it's we'll I'M 'sx ''s '12", "<|endoftext|>a<|ENDOFTEXT|>", "é ≠ ÀB ΣΑΣ İ ½ 中文", "a" * 5000, "x\x00y\x1cz"]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    return ODD + ["".join(pick.choice("ab'sStrelm .,12\n\té≠İ <|>中½") for _ in range(pick.randint(0, 60))) for _ in range(2000)]


def test_digests_match_the_tokenizer_library(spark, texts):
    t = Tokenizer.from_file(tokenizer_file())
    found = {r["doc_id"]: r for r in bpe.round_trip_digests(documents(spark, texts), bpe.read_tokenizer(tokenizer_file())).collect()}
    for i, text in enumerate(texts):
        ids = t.encode(text or "", add_special_tokens=False).ids
        decoded = t.decode(ids, skip_special_tokens=False)
        assert found[i]["n_tokens"] == len(ids), text
        assert found[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[i]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_encode_then_decode(spark):
    spec = bpe.read_tokenizer(tokenizer_file())
    encoded = bpe.encode(documents(spark, ["Hello, World", None]), spec)
    assert [r["text"] for r in bpe.decode(encoded, spec).orderBy("doc_id").collect()] == ["hello</w> ,</w> world</w>", ""]
    assert bpe.encode(documents(spark, []), spec).count() == 0


def test_a_text_longer_than_a_block(monkeypatch):
    import pyarrow as pa

    c = bpe.Codec(bpe.read_tokenizer(tokenizer_file()))
    text = pa.array(["one, two three " * 50, "", "four" * 30])
    whole = c.encode(text)
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 16)
    parts = c.encode(text)
    assert all((a == b).all() for a, b in zip(whole, parts))
