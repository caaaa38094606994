import hashlib
import re

import pytest

from returnlab.llm import exact_dedup
from tests.llm.rows import documents

LONG = " ".join(str(i * i) for i in range(9000))
TEXTS = ["a b", "a \n b", "ab", None, "", "  ", " ", "a b ", LONG, LONG.replace(" ", "\t"), LONG + "x", "a b", "a b", "é é"]


@pytest.mark.parametrize("address", [None, lambda chunk: len(chunk) % 3])
def test_groups_match_a_plain_comparison(spark, address):
    """Also with an address that many different chunks share."""
    found = exact_dedup.duplicate_groups(documents(spark, TEXTS), *([address] if address else []))
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    rows = {r["doc_id"]: r for r in found.collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(normal):
        assert (rows[i]["keep_id"], rows[i]["group_size"], rows[i]["kept"], rows[i]["text_sha256"]) == (
            normal.index(text), normal.count(text), normal.index(text) == i, hashlib.sha256(text.encode()).hexdigest())


def test_drop_keeps_all_columns(spark):
    docs = documents(spark, TEXTS)
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [0, 2, 3, 5, 7, 8, 10, 13]
    assert exact_dedup.duplicate_groups(documents(spark, [])).count() == 0
