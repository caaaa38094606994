"""Repair of conversations whose turns don't alternate as they should, at the least cost.

What a repair costs depends only on the roles and faults of a conversation's rows, so each
conversation is reduced to a short signature and every signature is solved once. Signatures
with equal endings also share the work for them: read from the end, they form an automaton
whose nodes are endings, and each node's cost to go and best next edit are worked out once
for every state of the turn grammar. Sorting signatures from the end visits the nodes depth
first, so a task keeps only those of the signature at hand.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlab.operators.joins import BROADCAST_ROWS
from returnlab.session import new_job_dir

#: Costs of edits. A truncated row that stays adds one more.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: Broadcast audits take this many bytes at most.
BROADCAST_BYTES = 16 << 20

_SPACE = " \t\n\v\f\r"

# States of the turn grammar, named by the last role: an optional system turn, then pairs of user and assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
_ENDS = (_START, _ASSISTANT)
_NAMES = {"u": "user", "a": "assistant"}

#: A node has for each state the cost to go, the first edit and the state behind it.
Node = tuple[tuple[float, str, int], ...]


def _turn(state: int) -> str:
    """The role, user or assistant, that a rewritten or inserted row has in this state."""
    return "a" if state == _USER else "u"


def _with_inserts(choices: list[tuple[float, str, int]]) -> Node:
    """Rows may also be inserted first. Of equal costs the edit that is first in the alphabet wins."""
    best = choices
    for _ in _NEXT:
        best = [min(own, (INSERT + best[_NEXT[q][_turn(q)]][0], "I", _NEXT[q][_turn(q)])) for q, own in enumerate(choices)]
    return tuple(best)


END = _with_inserts([(0 if q in _ENDS else float("inf"), "", q) for q in range(len(_NEXT))])


def node(row: str, rest: Node) -> Node:
    """The node of an ending that begins with ``row``, from the node of what follows.

    A row is its role's initial (x for other roles), in upper case if truncated, or - if it must go."""
    choices = []
    for q, follows in enumerate(_NEXT):
        options = [(DELETE + rest[q][0], "D", q)]
        if row != "-":
            extra, role = TRUNCATED * row.isupper(), row.lower()
            if role in follows:
                options.append((extra + rest[follows[role]][0], "K", follows[role]))
            to = follows[_turn(q)]
            options.append((REROLE + extra + rest[to][0], "R", to))
        choices.append(min(options))
    return _with_inserts(choices)


def _audit(nodes: list[Node]) -> str:
    """The edits of a signature; ``nodes`` are those of its endings, the shortest first."""
    edits, state, left = [], _START, len(nodes) - 1
    while edit := nodes[left][state][1]:
        edits.append(edit)
        state = nodes[left][state][2]
        left -= edit != "I"
    return "".join(edits)


def solve(signatures: DataFrame) -> DataFrame:
    """signature, cost and audit (the initials of the cheapest edits) of every distinct signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, before = [END], ""
        for batch in batches:
            costs, audits = [], []
            for ending in batch.column(0).to_pylist():
                del nodes[len(os.path.commonprefix([before, ending])) + 1:]
                for row in ending[len(nodes) - 1:]:
                    nodes.append(node(row, nodes[-1]))
                costs.append(int(nodes[-1][_START][0]))
                audits.append(_audit(nodes))
                before = ending
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], ["ending", "cost", "audit"])

    endings = signatures.select(F.reverse("signature").alias("ending")).distinct()
    return (endings.repartitionByRange("ending").sortWithinPartitions("ending")
            .mapInArrow(run, "ending string, cost long, audit string").select(F.reverse("ending").alias("signature"), "cost", "audit"))


def _ordered(rows: DataFrame, *more: str) -> DataFrame:
    """conv_id and its rows by turn: turn, role, digest of role and text, and columns named in ``more``."""
    named = rows.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    end = F.substring(F.rtrim("text", F.lit(_SPACE)), -1, 1)
    rows = named.withColumns({"digest": digest, "end": end})
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "digest", *more))).alias("rows"))


def _findings(rows: list[dict]) -> dict:
    """Signature and faults of a conversation. Each row counts with its first fault only."""
    seen, signature, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for r in rows:
        fault = "blank" if not r["end"] else "duplicate" if r["digest"] in seen else "truncated" if r["end"] not in ".!?" else None
        seen.add(r["digest"])
        if fault:
            faults[fault] += 1
        initial = r["role"][:1] if r["role"][:1] in ("s", "u", "a") else "x"
        signature.append("-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
    turns = {r["turn"] for r in rows} - {None}
    roles = [r["role"][:1] for r in rows]
    return faults | {"signature": "".join(signature), "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
                     "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))}


def find_faults(rows: DataFrame) -> DataFrame:
    """conv_id, signature, gaps, blank, duplicate, truncated and illegal of every conversation."""
    names = ("gaps", "blank", "duplicate", "truncated", "illegal")
    schema = pa.schema([("signature", pa.string()), *((n, pa.int64()) for n in names)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.RecordBatch.from_pylist([_findings(rows) for rows in batch.column(1).to_pylist()], schema)
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], ["conv_id", *schema.names])

    return _ordered(rows, "end").mapInArrow(run, f"conv_id {dict(rows.dtypes)['conv_id']}, signature string, {', '.join(f'{n} long' for n in names)}")


def _edited(rows: list[dict], audit: str) -> list[dict]:
    """The rows of a conversation after its edits."""
    out, state, left = [], _START, iter(rows)
    for edit in audit:
        row = {"role": "", "text": ""} if edit == "I" else next(left)
        if edit == "D":
            continue
        role = row["role"][:1] if edit == "K" else _turn(state)
        out.append({"role": row["role"] if edit == "K" else _NAMES[role], "text": row["text"]})
        state = _NEXT[state][role]
    return out


def repair(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Repair every conversation of ``rows`` (conv_id, turn, role, text) at the least cost, so
    that it has an optional system turn and then pairs of user and assistant turns, or no turn.

    Returns one row per conversation: conv_id; gaps (turn numbers missing between the first and
    the last); how many rows are blank, duplicate (role and text as in an earlier row) or
    truncated (not ending in . ! or ?); illegal (neighbours whose roles may not follow each
    other); cost; audit (K for rows kept, R given another role, D deleted, I inserted); and
    turns, the repaired conversation. Blank and duplicate rows are always deleted.

    Rows are taken by turn, those without one first, and equal turns by role; a null role or
    text is one space. ``conversations`` may name ids (conv_id) that are reported even if they
    have no rows. Rows without a conv_id are one conversation. Other columns are ignored.
    """
    spark, folder = rows.sparkSession, new_job_dir(rows.sparkSession, "conversation_repair")
    find_faults(rows).write.parquet(f"{folder}/faults")
    faults = spark.read.parquet(f"{folder}/faults")
    solve(faults).write.parquet(f"{folder}/audits")
    audits = spark.read.parquet(f"{folder}/audits")
    n, size = audits.agg(F.count(F.lit(1)), F.sum(F.length("signature") + F.length("audit"))).first()
    small = n <= BROADCAST_ROWS and (size or 0) <= BROADCAST_BYTES
    plans = faults.join(F.broadcast(audits) if small else audits, "signature").drop("signature").withColumnRenamed("conv_id", "id")
    columns = [c for c in plans.columns if c != "id"]
    if conversations is not None:
        named = conversations.select("conv_id").distinct()
        plans = named.join(plans, F.col("conv_id").eqNullSafe(F.col("id")), "full").select(
            F.coalesce("id", "conv_id").alias("id"), *(F.coalesce(c, F.lit("" if c == "audit" else 0)).alias(c) for c in columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            turns = [_edited(rows or [], audit) for rows, audit in zip(batch.column("rows").to_pylist(), batch.column("audit").to_pylist())]
            yield batch.select(["id", *columns]).append_column("turns", pa.array(turns, kind))

    # The texts move once, to the rows of their conversation.
    types = dict(plans.dtypes)
    schema = f"conv_id {types['id']}, {', '.join(f'{c} {types[c]}' for c in columns)}, turns array<struct<role: string, text: string>>"
    return _ordered(rows, "text").join(plans, F.col("conv_id").eqNullSafe(F.col("id")), "right").mapInArrow(run, schema)
