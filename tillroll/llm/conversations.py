"""Repairing the structure of chat conversations with the cheapest edits.

A sound conversation is empty, or it has an optional system turn and then user and assistant
turns by pairs. Turns can be kept, given the other role, deleted or inserted; a dynamic program
finds the cheapest edits. Of equally cheap ones it takes those whose letters come first in
ASCII order.

The edits so far are linked nodes, so all candidates share what they have in common. Each node
knows its ancestors 1, 2, 4, ... steps back and a rolling hash of its letters, which lets two
candidates be compared in logarithmic time by a search for their longest common prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

BLANKS = "\t\n\x0b\x0c\r "
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED = 5  # what it costs to leave a text without its end
_ROLES = {"s": "system", "u": "user", "a": "assistant"}
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}  # the role due after the last one
_MODULUS = (1 << 61) - 1
_TURN = pa.struct([("place", pa.int64()), ("role", pa.string()), ("from_role", pa.string()), ("digest", pa.binary())])
_AUDIT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "turns array<struct<place: long, role: string, from_role: string, digest: binary>>")


class Edits:
    """Sequences of edit letters as a tree of nodes, numbered from the empty one, 0."""

    def __init__(self):
        self.letters, self.depths, self.hashes = [""], [0], [0]
        self.ancestors: list[tuple[int, ...]] = [()]

    def add(self, node: int, letter: str) -> int:
        """The sequence of a node followed by one more letter."""
        back, step = [node], 0
        while step < len(self.ancestors[back[-1]]):
            back.append(self.ancestors[back[-1]][step])
            step += 1
        self.letters.append(letter)
        self.depths.append(self.depths[node] + 1)
        self.hashes.append((self.hashes[node] * 1_000_003 + ord(letter)) % _MODULUS)
        self.ancestors.append(tuple(back))
        return len(self.letters) - 1

    def _at_depth(self, node: int, depth: int) -> int:
        while self.depths[node] > depth:
            node = self.ancestors[node][(self.depths[node] - depth).bit_length() - 1]
        return node

    def _same(self, a: int, b: int) -> bool:
        """Whether two nodes of one depth hold the same letters.

        Equal letters lead to one state of the program and so are one node: where only the
        hashes agree, they collide.
        """
        return self.hashes[a] == self.hashes[b] and a == b

    def before(self, a: int, b: int) -> bool:
        """Whether the letters of ``a`` come before those of ``b`` in ASCII order."""
        depth = min(self.depths[a], self.depths[b])
        x, y = self._at_depth(a, depth), self._at_depth(b, depth)
        if self._same(x, y):
            return self.depths[a] < self.depths[b]
        for step in reversed(range(len(self.ancestors[x]))):
            if step < len(self.ancestors[x]) and not self._same(self.ancestors[x][step], self.ancestors[y][step]):
                x, y = self.ancestors[x][step], self.ancestors[y][step]
        return self.letters[x] < self.letters[y]

    def text(self, node: int) -> str:
        out = []
        while node:
            out.append(self.letters[node])
            node = self.ancestors[node][0]
        return "".join(reversed(out))


def cheapest_edits(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and letters of the best repair of (role initial, must go, is truncated) turns."""
    edits = Edits()
    best = {"": (0, 0)}  # by the role of the last turn left: cost and node

    def offer(found: dict, state: str, cost: int, node: int, letter: str) -> None:
        cost += COSTS[letter]
        if state not in found or cost <= found[state][0]:
            new = edits.add(node, letter)
            if state not in found or cost < found[state][0] or edits.before(new, found[state][1]):
                found[state] = (cost, new)

    def with_inserts() -> dict:
        found = dict(best)
        for state, (cost, node) in best.items():
            offer(found, _NEXT[state], cost, node, INSERT)
        return found

    for initial, must_go, truncated in turns:
        found = {}
        for state, (cost, node) in with_inserts().items():
            offer(found, state, cost, node, DELETE)
            if not must_go:
                due, left = _NEXT[state], cost + TRUNCATED * truncated
                offer(found, due, left, node, REROLE)
                if initial == due or (initial == "s" and state == ""):
                    offer(found, initial, left, node, KEEP)
        best = found
    ends = [end for state, end in with_inserts().items() if state in ("", "a")]
    cost, node = ends[0]
    for other in ends[1:]:
        if other[0] < cost or (other[0] == cost and edits.before(other[1], node)):
            cost, node = other
    return cost, edits.text(node)


def _repaired(rows: list[tuple], letters: str) -> list[dict]:
    """The turns that remain, as what is needed to find their texts again."""
    out, row, last = [], iter(rows), ""
    for letter in letters:
        role, digest = (None, None) if letter == INSERT else next(row)[1:3]
        if letter != DELETE:
            last = role[:1] if letter == KEEP else _NEXT[last]
            out.append({"place": len(out), "role": role if letter == KEEP else _ROLES[last], "from_role": role, "digest": digest})
    return out


def _audited(conv_id: int | None, rows: list[tuple]) -> tuple:
    """The report on one conversation: (turn, role, digest of the text, blank, truncated) rows in order."""
    seen, faults, turns = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, []
    for _, role, digest, blank, truncated in rows:
        fault = "blank" if blank else "duplicate" if (role, digest) in seen else "truncated" if truncated else None
        seen.add((role, digest))
        if fault:
            faults[fault] += 1
        turns.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {r[0] for r in rows if r[0] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, letters = cheapest_edits(turns)
    return conv_id, gaps, *faults.values(), illegal, cost, letters, _repaired(rows, letters)


def _digest(text: str | Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _filled(turns: DataFrame) -> DataFrame:
    """Roles and texts without nulls, which read as one blank."""
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text): its faults and best repair.

    ``blank``, ``duplicate`` and ``truncated`` count rows by their first fault, ``gaps`` the
    missing turn numbers and ``illegal`` the neighbours whose roles don't follow each other.
    ``audit`` has a letter for each edit; ``turns`` lists what remains. Rows are taken by turn, nulls
    first, then by role and text. Rows without a conv_id make up one conversation.

    A conversation's edits are one sequence, so one task works through it. Texts stay out of
    that: a turn takes part with its role and a digest.
    """
    bare = F.rtrim("text", F.lit(BLANKS))
    light = _filled(turns).select("conv_id", "turn", "role", _digest("text").alias("digest"), (bare == "").alias("blank"),
                                  (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    ordered = light.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), *[(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                            ("audit", pa.string()), ("turns", pa.list_(_TURN))])
        current, rows, out = None, [], []
        for batch in batches:
            for conv_id, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and conv_id != current:
                    out.append(_audited(current, rows))
                    rows = []
                current = conv_id
                rows.append(tuple(row))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], f.type) for i, f in enumerate(schema)], schema=schema)
            out = []
        if rows:
            out = [_audited(current, rows)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], f.type) for i, f in enumerate(schema)], schema=schema)

    return ordered.mapInArrow(run, _AUDIT)


def repaired_turns(turns: DataFrame, audited: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, ``place`` from 0, role and text.

    ``audited`` comes from :func:`audit_conversations`, stored if it is used twice. An inserted turn
    has an empty text. Repeated turns never remain, so role and digest tell the texts apart.
    """
    left = audited.select("conv_id", F.inline("turns"))
    texts = _filled(turns).withColumn("digest", _digest("text")).dropDuplicates(["conv_id", "role", "digest"])
    same = (left["conv_id"].eqNullSafe(texts["conv_id"])) & (left["from_role"] == texts["role"]) & (left["digest"] == texts["digest"])
    return left.join(texts, same, "left").select(left["conv_id"], "place", left["role"], F.coalesce("text", F.lit("")).alias("text"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The audit of every conversation, and the turns of the repaired ones."""
    audited = stored(audit_conversations(turns), "conversation-audit")
    return audited, repaired_turns(turns, audited)
