import hashlib
import heapq
import itertools
import re

from returnlab.llm import structure
from returnlab.llm.queries import repaired_chats

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_audit(signature):
    """The cheapest edits, by trying all of them in the order of their cost and letters."""
    tried, seen = [(0, "", 0, "")], set()
    while tried:
        cost, audit, at, roles = heapq.heappop(tried)
        if (cost, audit, at, roles) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((cost, audit, at, roles))
        if at == len(signature) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        for role in "ua":
            heapq.heappush(tried, (cost + 2, audit + "I", at, roles + role))
        if at < len(signature):
            row = signature[at]
            heapq.heappush(tried, (cost + 3, audit + "D", at + 1, roles))
            if row != "-":
                heapq.heappush(tried, (cost + row.isupper(), audit + "K", at + 1, roles + row.lower()))
                for role in "ua":
                    heapq.heappush(tried, (cost + 2 + row.isupper(), audit + "R", at + 1, roles + role))


def test_audits_are_the_cheapest_of_all_edits(spark):
    signatures = ["".join(s) for n in range(4) for s in itertools.product("suaxSUAX-", repeat=n)] + ["suauaua", "uuaas", "aaxuu", "u-aUsa"]
    frame = spark.createDataFrame([(s,) for s in signatures * 2], "signature string")
    found = {r["signature"]: (r["cost"], r["audit"]) for r in structure.solve(frame).collect()}
    assert found == {s: plain_audit(s) for s in signatures}


def repaired(spark, rows, **more):
    return {r["conv_id"]: r for r in structure.repair(spark.createDataFrame(rows, SCHEMA), **more).collect()}


def test_faults_and_repaired_turns(spark):
    # Conversations made up for the test.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."),
            (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "user", "so"), (2, 5, "tool", " \t"),
            (3, None, None, None), (3, None, "assistant", "Yes!"), (4, 7, "user", "What?")]
    found = repaired(spark, [r for r in reversed(rows)])
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert {i: tuple(r[n] for n in names) for i, r in found.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 1, 1, 1, 3, 9, "KDRD"), 3: (0, 1, 0, 0, 1, 5, "DIK"), 4: (0, 0, 0, 0, 0, 2, "KI")}
    turns = {i: [(t["role"], t["text"]) for t in r["turns"]] for i, r in found.items()}
    assert turns == {1: [("system", "Be brief."), ("user", "Hi."), ("assistant", "Hello.")], 2: [("user", "Hi."), ("assistant", "so")],
                     3: [("user", ""), ("assistant", "Yes!")], 4: [("user", "What?"), ("assistant", "")]}


def test_long_missing_and_repeated_conversations(spark):
    # Made up: one conversation of many turns, many of one turn, and one without an id.
    rows = [(1, t, ("user", "assistant")[t % 2], f"{t}.") for t in range(20_001)] + [(i, 0, "user", "x " * 5 + ".") for i in range(2, 500)]
    rows += [(None, 0, "assistant", "a" * 2_000_000 + ".")]
    found = repaired(spark, rows, conversations=spark.createDataFrame([(900,), (1,), (900,)], "conv_id long"))
    assert len(found) == 501 and found[1]["audit"] == "K" * 20_001 + "I" and found[None]["audit"] == "IK"
    assert (found[900]["cost"], found[900]["audit"], found[900]["turns"]) == (0, "", [])


def test_digests(spark):
    rows = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "user", "Yes.")], SCHEMA)
    digests = {r["conv_id"]: r["repaired_sha256"] for r in repaired_chats(rows, spark.createDataFrame([(1,), (2,)], "conv_id long")).collect()}
    assert digests == {1: hashlib.sha256(b"user:Hi.\nassistant:Yes.").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}
    assert repaired_chats(rows.limit(0), rows.select("conv_id").limit(0)).count() == 0
