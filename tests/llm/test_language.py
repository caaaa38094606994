import os
from collections import Counter

import pytest

from returnlab.llm import language, queries
from tests.llm.rows import documents


def test_held_out_accuracy(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.01")
    lang = queries.documents(spark, folder).select("doc_id", "lang")
    found = queries.document_languages(spark, folder).where("held_out").join(lang, "doc_id").collect()
    assert len(found) > 100
    assert sum(r["lang"] == r["lang_pred"] for r in found) / len(found) > 0.97


def test_odd_texts(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("x", None)], "text string, lang string")
    profiles = language.learn_profiles(labelled)
    assert set(profiles) == {"en", "de"}
    docs = documents(spark, ["The dog", "DER HUND", None, "", "12 !?", "中", "the dog " * 100_000])
    found = [(r["lang_pred"], r["score"]) for r in language.identify(docs, profiles).orderBy("doc_id").collect()]
    assert [f[0] for f in found] == ["en", "de", "und", "und", "und", "de", "en"]
    assert all(0 <= s <= 1 for _, s in found) and found[5][1] == pytest.approx(0, abs=0.01)
    assert [r["lang_pred"] for r in language.identify(docs, {}).collect()] == ["und"] * 7
    assert language.identify(documents(spark, []), profiles).count() == 0


def test_profile_counts_letters_and_borders():
    ab = [(ord(c)) for c in "ab"]
    assert sorted(language.ngrams("A1b").tolist()) == sorted(
        [*ab, 32 << 21 | ab[0], ab[0] << 21 | 32, 32 << 21 | ab[1], ab[1] << 21 | 32,
         (32 << 21 | ab[0]) << 21 | 32, (ab[0] << 21 | 32) << 21 | ab[1], (32 << 21 | ab[1]) << 21 | 32])


def plain_prediction(text, profiles, size):
    """The language whose ranks are the least out of place, n-gram by n-gram."""
    words = "".join(c if c.isalpha() else " " for c in (text or "").lower()).split()
    line = f" {' '.join(words)} "
    seen = Counter(line[i:i + n] for n in (1, 2, 3) for i in range(len(line) - n + 1) if line[i:i + n] != " ") if words else {}
    code = lambda g: sum(ord(c) << 21 * k for k, c in enumerate(reversed(g)))
    own = sorted(map(code, seen), key=lambda c, n={code(g): n for g, n in seen.items()}: (-n[c], c))[:size]
    far = {lang: sum(abs(profile.index(c) - k) if c in profile else size for k, c in enumerate(own)) for lang, profile in profiles.items()}
    return min(sorted(far), key=far.get) if own else "und"


def test_predictions_match_ranking_ngram_by_ngram(spark, small_dir, monkeypatch):
    docs = queries.documents(spark, small_dir)
    profiles = language.learn_profiles(docs, 150)
    monkeypatch.setattr(language, "PART_CHARS", 100)
    known = language.Identifier(profiles, 150)
    for r in docs.where("length(text) < 3000").limit(60).collect():
        assert known.predict(r["text"])[0] == plain_prediction(r["text"], profiles, 150)
