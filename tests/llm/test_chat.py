"""The conversations here are made up for the tests."""
import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from returnlab.llm import chat

PARTS = st.lists(st.sampled_from(["\\", "### ", "###", "</turn>", "\n", ": ", "user", "x", " ", "é"]), max_size=8).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(PARTS, PARTS), max_size=4))
def test_every_conversation_comes_back(turns):
    assert [(r, t) for r, t, _ in chat.parse(chat.render(turns))] == turns


def test_plain_texts_are_not_escaped():
    assert chat.render([("user", r"a \ b"), ("assistant", "ok: yes")]) == "### user: a \\ b</turn>\n### assistant: ok: yes</turn>\n"


def test_rows_become_conversations(spark):
    rows = spark.createDataFrame(
        [(1, 1, "assistant", "b</turn>"), (1, 0, "user", "a"), (1, 2, "assistant", None), (2, None, None, None), (1, 3, "assistant", "é")],
        "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.read_back_digests(chat.format_conversations(rows)).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert found[1]["turns_sha256"] == digest("user\na\nassistant\nb</turn>\nassistant\n\nassistant\né\n")
    assert (found[1]["n_turns"], found[1]["loss_chars"], found[1]["loss_sha256"]) == (4, 9, digest("b</turn>é"))
    assert (found[2]["n_turns"], found[2]["loss_chars"]) == (1, 0)
    assert chat.format_conversations(rows.limit(0)).count() == 0


def test_long_runs_of_backslashes_and_clashing_columns(spark):
    turns = [("user", "\\" * 1_000_000 + "x" + "\\" * 1_000_001), ("assistant", "\\" * 500_000 + "</turn>")]
    assert [(r, t) for r, t, _ in chat.parse(chat.render(turns))] == turns
    rows = spark.createDataFrame([(1, 0, "user", "a", "own"), (1, 0, "user", "a", "own")], "conv_id long, turn long, role string, text string, formatted string")
    assert [r["n_turns"] for r in chat.read_back_digests(chat.format_conversations(rows)).collect()] == [2]


def test_a_table(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/conversations.parquet")
    turns = {}
    for r in sorted(rows.collect(), key=lambda r: (r["conv_id"], r["turn"])):
        turns.setdefault(r["conv_id"], []).append(f"{r['role']}\n{r['text']}\n")
    found = {r["conv_id"]: r["turns_sha256"] for r in chat.read_back_digests(chat.format_conversations(rows)).collect()}
    assert found == {i: hashlib.sha256("".join(t).encode()).hexdigest() for i, t in turns.items()}
