"""Repair of damaged conversations with the cheapest edits.

A sound conversation has an optional system turn and then user and assistant
turns by turns, or no turn at all. Turns are taken in their order (null turn
numbers first; equal numbers by role, then by the texts' hashes). A turn's
first fault counts: blank text, the same role and text as an earlier turn, or a
text that doesn't end in ``.``, ``!`` or ``?``. Edits are written as letters:

====== ============================================= =================
Letter Edit                                          Cost
====== ============================================= =================
D      delete the turn                               4
I      insert an empty user or assistant turn        3
K      keep the turn                                 0, or 3 if cut off
R      make it a user or assistant turn              3, or 6 if cut off
====== ============================================= =================

Blank and repeated turns must go. Of equally cheap repairs, the one whose
letters come first in ASCII order is taken. To find it, each pair of a turn
and the role before it is a node, with the cost of the cheapest way to the end.
Its cheapest edits lead to further nodes. Nodes are ranked by the first 1, 2,
4, 8, ... letters of their ways, each time from the ranks of the length before;
ranks choose among a node's edits, and pointers doubled in the same steps read
off the whole way.

Turns reach the planning step as a few bytes each, sorted by Spark, and one
conversation is held as about 20 bytes a turn. Texts are streamed: a
conversation's turns pass one task in order, and none are gathered. Null roles
and texts count as empty. A table without turns gives an empty result; extra
columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Characters that don't count as text.
BLANKS = " \t\n\x0b\x0c\r"

#: A turn's code is its role's initial (as placed in INITIALS, else 0) and four times its first fault.
INITIALS = " sua"
BLANK, DUPLICATE, CUT = 1, 2, 3

#: States are the role before a turn: 0 none, 1 system, 2 user, 3 assistant.
#: The role that an inserted or changed turn takes after each, and what a kept one leads to (-1: not allowed).
FOLLOWS = np.array([2, 2, 3, 2])
KEPT = np.array([[-1, -1, -1, -1], [1, -1, -1, -1], [2, 2, -1, 2], [-1, -1, 3, -1]])
ROLES = {2: "user", 3: "assistant"}
LETTERS = b"DIKR"

#: Turns whose nodes are ranked at a time.
BLOCK = 1 << 14


def _order(role: Column, text: Column) -> list[Column]:
    """What sorts the turns of one number; equal turns alone have equal values."""
    return [role.alias("role"), F.unhex(F.md5(text)).alias("hash")]


def turn_codes(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, hash, code, n)`` for the `n` turns of equal number, role and text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    trimmed = F.rtrim(text, F.lit(BLANKS))
    fault = (F.when(trimmed == "", BLANK)
             .when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), CUT).otherwise(0))
    initial = F.greatest(F.instr(F.lit(INITIALS), F.substring(role, 1, 1)) - 1, F.lit(0))
    return (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *_order(role, text),
                         (initial + 4 * fault).cast("int").alias("code"))
            .groupBy("conv_id", "turn", "role", "hash", "code").agg(F.count("*").alias("n")))


def costs_to_end(codes: np.ndarray) -> np.ndarray:
    """For each turn (and the end) and each state before it, the cost of the cheapest way to the end."""
    costs = np.empty((len(codes) + 1, 4), np.int64)
    none, system, user, assistant = costs[-1] = 0, 6, 3, 0
    for i in range(len(codes) - 1, -1, -1):
        initial, fault = codes[i] & 3, codes[i] >> 2
        a, b, c, d = none + 4, system + 4, user + 4, assistant + 4
        if fault in (0, CUT):
            more = fault and 3
            a, b = min(a, user + 3 + more), min(b, user + 3 + more)
            c, d = min(c, assistant + 3 + more), min(d, user + 3 + more)
            if initial == 1:
                a = min(a, system + more)
            elif initial == 2:
                a, b, d = min(a, user + more), min(b, user + more), min(d, user + more)
            elif initial == 3:
                c = min(c, assistant + more)
        c, d = min(c, d + 3), min(d, c + 3)
        none, system, user, assistant = costs[i] = min(a, c + 3), min(b, c + 3), c, d
    return costs


def least_ways(blocks: list[tuple[np.ndarray, np.ndarray, int, bool]]) -> list[tuple[bytes, int]]:
    """The least letters of each block and the state after it.

    A block has some turns' codes, the costs at each and after the last, the
    state before the first, and whether the conversation ends with it.
    """
    ends = np.cumsum([len(costs) for _, costs, _, _ in blocks])
    code, over = np.zeros(ends[-1], np.int64), np.zeros(ends[-1], np.int64)
    cost = np.concatenate([costs for _, costs, _, _ in blocks]).ravel()
    for end, (codes, _, _, last) in zip(ends, blocks):
        code[end - 1 - len(codes):end - 1] = codes
        over[end - 1] = 1 if last else 2
    node = np.arange(4 * len(code))
    state, over = node & 3, np.repeat(over, 4)
    initial, fault = np.repeat(code & 3, 4), np.repeat(code >> 2, 4)
    after, kept, extra = node - state + 4, KEPT[initial, state], 3 * (fault == CUT)
    free = (over == 0) & ((fault == 0) | (fault == CUT))
    # Where each edit leads, in the order of the letters, and whether a cheapest way begins with it.
    leads = np.stack([after + state, node - state + FOLLOWS[state], after + kept, after + FOLLOWS[state]])
    leads = np.minimum(leads, len(node) - 1)
    price = np.stack([np.full(len(node), 4), np.full(len(node), 3), extra, 3 + extra])
    allowed = np.stack([over == 0, over < 2, free & (kept >= 0), free])
    cheapest = allowed & (price + cost[leads] == cost)
    stops = ~cheapest.any(axis=0)

    def chosen(rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.where(cheapest, np.arange(4)[:, None] * len(node) + rank[leads], 4 * len(node)).argmin(axis=0)
        return place, np.where(stops, node, leads[place, node])

    letter, to = chosen(np.zeros(len(node), np.int64))
    rank = np.where(stops, 0, letter + 1)
    while (to[to] != to).any():
        rank = np.unique(rank * len(node) + rank[to], return_inverse=True)[1]
        to = to[to]

    letter, to = chosen(rank)
    way = np.concatenate([[0], 4 * ends[:-1]]) + [state for _, _, state, _ in blocks]
    begins, left = way, (~stops).astype(np.int64)
    while (to[to] != to).any():
        way = np.concatenate([way, to[way]])
        left, to = left + left[to], to[to]
    way = np.unique(np.concatenate([way, to[way]]))
    way = way[~stops[way]]
    block = np.searchsorted(4 * ends, way, side="right")
    way = way[np.lexsort((-left[way], block))]
    letters = np.frombuffer(LETTERS, np.uint8)[letter[way]].tobytes()
    bounds = np.concatenate([[0], np.cumsum(np.bincount(block, minlength=len(blocks)))])
    return [(letters[a:b], int(to[first] & 3)) for a, b, first in zip(bounds, bounds[1:], begins)]


def audits(conversations: list[np.ndarray]) -> list[tuple[int, str]]:
    """The cost and letters of each conversation's repair."""
    costs = [costs_to_end(codes) for codes in conversations]
    ways, state = [b""] * len(costs), [0] * len(costs)
    for at in range(0, max(map(len, conversations), default=0) + 1, BLOCK):
        here = [i for i, codes in enumerate(conversations) if len(codes) > at or at == 0]
        blocks = [(conversations[i][at:at + BLOCK], costs[i][at:at + BLOCK + 1], state[i],
                   len(conversations[i]) <= at + BLOCK) for i in here]
        for i, (letters, after) in zip(here, least_ways(blocks)):
            ways[i] += letters
            state[i] = after
    return [(int(cost[0, 0]), way.decode()) for cost, way in zip(costs, ways)]


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """``(conv_id, turn numbers, are they null, codes)`` of each conversation in sorted rows."""
    held: list[tuple] = []
    for batch in batches:
        ids = batch.column("conv_id").to_pylist()
        turn = batch.column("turn")
        null = turn.is_null().to_numpy(zero_copy_only=False)
        turn = turn.fill_null(0).to_numpy()
        code, n = batch.column("code").to_numpy(), batch.column("n").to_numpy()
        # Of equal turns in one place, all but the first repeat it.
        again = np.repeat(np.cumsum(n) - n, n) != np.arange(n.sum())
        turn, null, code = np.repeat(turn, n), np.repeat(null, n), np.repeat(code, n)
        code = np.where(again & (code >> 2 != BLANK), code & 3 | DUPLICATE << 2, code)
        ends = np.cumsum(n)
        changes = [i for i in range(1, len(ids)) if ids[i] != ids[i - 1]]
        for a, b in zip([0, *changes], [*changes, len(ids)]):
            if b == a:
                continue
            if held and held[0][0] != ids[a]:
                yield held[0][0], *(np.concatenate(part) for part in list(zip(*held))[1:])
                held = []
            rows = slice(ends[a - 1] if a else 0, ends[b - 1])
            held.append((ids[a], turn[rows], null[rows], code[rows]))
    if held:
        yield held[0][0], *(np.concatenate(part) for part in list(zip(*held))[1:])


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, codes, size = [], [], 0

    def done() -> pa.RecordBatch:
        columns = zip(*[(*row, cost, audit) for row, (cost, audit) in zip(rows, audits(codes))])
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                          ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    for conv_id, turn, null, code in _conversations(batches):
        turn = turn[~null]
        gaps = int(turn[-1] - turn[0] - np.count_nonzero(np.diff(turn))) if len(turn) else 0
        initial = code & 3
        pairs = 4 * initial[:-1] + initial[1:]
        faults = np.bincount(code >> 2, minlength=4)
        rows.append((conv_id, gaps, int(faults[BLANK]), int(faults[DUPLICATE]), int(faults[CUT]),
                     int(np.count_nonzero(~np.isin(pairs, [4 * 1 + 2, 4 * 2 + 3, 4 * 3 + 2])))))
        codes.append(code)
        size += len(code)
        if size >= BLOCK:
            yield done()
            rows, codes, size = [], [], 0
    if rows:
        yield done()


def plan_repairs(turns: DataFrame) -> DataFrame:
    """For each conversation with turns, its faults and the letters of its cheapest repair.

    Returns ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)``:
    `gaps` are turn numbers missing between the first and the last, `illegal`
    are neighbours whose roles may not follow each other.
    """
    codes = turn_codes(turns).repartition("conv_id")
    # An earlier turn of the same role and text makes all later ones repeats.
    key = "conv_id, role, hash"
    first = F.expr(f"row_number() over (partition by {key} order by turn)") == 1
    code = F.when(~first & (F.col("code").bitwiseAND(12) != 4 * BLANK),
                  F.col("code").bitwiseAND(3) + 4 * DUPLICATE).otherwise(F.col("code"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (codes.withColumn("code", code).sortWithinPartitions("conv_id", "turn", "role", "hash")
            .select("conv_id", "turn", "code", "n")
            .mapInArrow(_plan, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, "
                               "illegal long, cost long, audit string"))


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows, each conversation's audit before its turns, to repaired turns."""
    conv_id, audit, at, state, place = None, "", 0, 0, 0
    out: list[tuple] = []

    def inserted() -> None:
        nonlocal at, state, place
        while audit[at:at + 1] == "I":
            state = int(FOLLOWS[state])
            out.append((conv_id, place, ROLES[state], ""))
            at, place = at + 1, place + 1

    def batch() -> pa.RecordBatch:
        columns = zip(*out) if out else [[]] * 4
        types = [id_type, pa.int64(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          ["conv_id", "place", "role", "text"])

    for rows in batches:
        id_type = rows.schema.field("conv_id").type
        for row in zip(*[rows.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")]):
            if row[1] is not None:
                conv_id, audit, at, state, place = row[0], row[1], 0, 0, 0
                # A conversation's last insertions follow its last turn, which may lie in a later batch.
                inserted()
                continue
            edit, role = audit[at], row[2]
            at += 1
            if edit != "D":
                state = int(FOLLOWS[state]) if edit == "R" else INITIALS.index(role[0])
                out.append((conv_id, place, ROLES[state] if edit == "R" else role, row[3]))
                place += 1
            inserted()
        yield batch()
        out.clear()


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns ``(conv_id, place, role, text)``, in order within each partition."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.lit(None).cast("string").alias("audit"),
                        F.col("turn").cast("long").alias("turn"), *_order(role, text), text.alias("text"))
    heads = plans.select("conv_id", "audit")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "hash")
            .select("conv_id", "audit", "role", "text")
            .mapInArrow(_repair, f"conv_id {kind}, place long, role string, text string"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv_id, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([conv_id]), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    for rows in batches:
        for key, place, role, text in zip(*[column.to_pylist() for column in rows.columns]):
            if place == 0:
                if digest:
                    yield row()
                conv_id, digest = key, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
    if digest:
        yield row()


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of each conversation's ``role:text`` lines, from what `repair_turns` returns."""
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(_digest, f"conv_id {kind}, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each id of `conversations`: its faults, cost and audit, and the repaired transcript's digest.

    Ids without turns have zeros, an empty audit and the digest of an empty text.
    """
    plans = plan_repairs(turns)
    digests = transcript_digests(repair_turns(turns, plans))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (conversations.select("conv_id").distinct().join(plans, "conv_id", "left").join(digests, "conv_id", "left")
            .select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
