"""Repairing the turn structure of conversations with the fewest edits.

A conversation should be an optional system turn, then user and assistant in turn, ending with
the assistant. Its edits form a lattice: a node is a number of turns read and the role written
last, an arc keeps, rewrites, deletes or inserts a turn at a cost. The cheapest repair is a
shortest path, found by auction: a path grows from a node along its best arc, and where a
node's price is below its best offer, the price rises and the path draws back. Prices settle
from the last turn to the first. An arc is then tight if it costs just the difference of its
prices, and following the tight arc with the smallest letter gives the first of all cheapest
repairs in alphabetical order.

Texts stay where they are while this happens: a turn is two letters here, its role's initial and
its fault, so a conversation of any length travels as about as many bytes as its list of edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
WHITE = " \t\n\x0b\x0c\r"
# Roles written last, by number: none, system, user, assistant. What may follow each of them,
# and what is written where a turn is rewritten or inserted.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
WRITTEN = ("user", "user", "assistant", "user")
ORDER = ["conv", "turn", "role", "head", "print"]
AUDIT = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint,"
    " cost bigint, audit string"
)
PIECE = "conv string, place bigint, lowest bigint, highest bigint, turns bigint, marks string"


class Arc(NamedTuple):
    letter: str
    cost: int
    role: int
    reads: bool  # whether it goes on to the next turn


def arcs(role: int, mark: str) -> list[Arc]:
    """Edits possible at a turn ``mark`` (empty behind the last) after some role."""
    out = [Arc("I", INSERT, FOLLOWS[role][WRITTEN[role][0]], False)]
    if not mark:
        return out + [Arc("", 0, role, True)] * (role in (0, 3))
    initial, fault = mark
    out.append(Arc("D", DELETE, role, True))
    if fault not in "bd":
        more = TRUNCATED if fault == "t" else 0
        out.append(Arc("R", REROLE + more, FOLLOWS[role][WRITTEN[role][0]], True))
        if initial in FOLLOWS[role]:
            out.append(Arc("K", KEEP + more, FOLLOWS[role][initial], True))
    return out


@lru_cache(100_000)
def settled(mark: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], str]:
    """Prices at a turn for every role written last, given those behind it, and the first letter of each repair."""
    prices = [0] * 4
    offers = lambda role: [(a.cost + (after[a.role] if a.reads else prices[a.role]), a.letter, a) for a in arcs(role, mark)]
    for origin in range(4):
        path = [origin]
        while path:
            best, _, arc = min(offers(path[-1]))
            if prices[path[-1]] < best:
                prices[path[-1]] = best
                path = path[:-1] or [origin]
            elif arc.reads:  # prices behind this turn have settled, so the whole path has
                break
            else:
                path.append(arc.role)
    return tuple(prices), "".join(min(offers(role))[1] or "." for role in range(4))


@lru_cache(10_000)
def cheapest_repair(marks: str) -> tuple[int, str]:
    """Cost and edits for a conversation given as initial and fault of each turn."""
    prices, letters = settled("", (0,) * 4)
    cost, steps = 0, [letters]
    for i in range(len(marks) - 2, -1, -2):
        least = min(prices)
        cost += least
        prices, letters = settled(marks[i : i + 2], tuple(p - least for p in prices))
        steps.append(letters)
    role, audit = 0, []
    for i in range(len(steps) - 1, -1, -1):
        mark = marks[len(marks) - 2 * i :][:2] if i else ""
        while (letter := steps[i][role]) != ".":
            audit.append(letter)
            if letter in "IR":
                role = FOLLOWS[role][WRITTEN[role][0]]
            elif letter == "K":
                role = FOLLOWS[role][mark[0]]
            if letter != "I":
                break
    return cost + prices[0], "".join(audit)


def summary(pieces: list) -> tuple:
    """The columns of ``AUDIT`` for one conversation."""
    marks = "".join(p["marks"] for p in pieces)
    dated = [p for p in pieces if p["turns"]]
    gaps = 0
    if dated:
        shared = sum(a["highest"] == b["lowest"] for a, b in zip(dated, dated[1:]))
        gaps = dated[-1]["highest"] - dated[0]["lowest"] + 1 - sum(p["turns"] for p in dated) + shared
    initials, faults = marks[::2], marks[1::2]
    illegal = max(len(initials) - 1, 0) - sum(a + b in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, *cheapest_repair(marks)


def keyed(turns: DataFrame) -> DataFrame:
    """Turns with the columns that order them; a null role or text is one space."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select(
        F.col("conv_id").cast("string").alias("conv"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.substring(text, 1, 40).alias("head"),
        F.unhex(F.sha2(text, 256)).alias("print"), text.alias("text"),
    )


def marked(turns: DataFrame) -> DataFrame:
    """Each different turn with its two letters, followed by those of its repetitions."""
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    # Equal turns become one before anything is sorted, however many there are.
    once = keyed(turns).groupBy(*ORDER, end.alias("end")).agg(F.count("*").cast("int").alias("copies"))
    earlier = F.expr("row_number() over (partition by conv, role, print order by turn) > 1")
    again = F.when(F.col("end") == "", "b").otherwise("d")
    fault = F.when((F.col("end") == "") | earlier, again).when(~F.col("end").isin(*".!?"), "t").otherwise("f")
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin(*"sua"), initial).otherwise("x")
    marks = F.concat(initial, fault, F.repeat(F.concat(initial, again), F.col("copies") - 1))
    return once.select(*ORDER, marks.alias("marks"))


def audits(turns: DataFrame) -> DataFrame:
    """One row per conversation, ``conv`` and the columns of ``AUDIT``."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = TaskContext.get().partitionId() << 40
        for batch in filter(len, batches):
            conv, turn, known = pd.factorize(batch["conv"], use_na_sentinel=False)[0], batch["turn"].to_numpy(), batch["known"].to_numpy()
            new = np.r_[True, conv[1:] != conv[:-1]]
            first = np.flatnonzero(new)
            last = np.r_[first[1:], len(conv)]
            fresh = known & (new | np.r_[True, ~known[:-1] | (turn[1:] != turn[:-1])])
            marks = batch["marks"].tolist()
            yield pd.DataFrame(
                {
                    "conv": batch["conv"].to_numpy()[first], "place": place + np.arange(len(first)),
                    # Turns without a number come first.
                    "lowest": turn[np.minimum(first + np.add.reduceat(~known, first, dtype=np.int64), last - 1)],
                    "highest": turn[last - 1], "turns": np.add.reduceat(fresh, first, dtype=np.int64),
                    "marks": ["".join(marks[a:b]) for a, b in zip(first, last)],
                }
            )
            place += len(first)

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conv", *[field.split()[0] for field in AUDIT.split(",")]]
        for batch in batches:
            yield pd.DataFrame([(conv, *summary(p)) for conv, p in zip(batch["conv"], batch["pieces"])], columns=columns)

    # A long conversation is spread over tasks by the order of its turns.
    ranged = marked(turns).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    known = F.col("turn").isNotNull()
    parts = ranged.select("conv", F.coalesce("turn", F.lit(0)).alias("turn"), known.alias("known"), "marks").mapInPandas(pieces, PIECE)
    whole = parts.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("place", "lowest", "highest", "turns", "marks"))).alias("pieces"))
    return whole.mapInPandas(solved, f"conv string, {AUDIT}")


def with_audits(turns: DataFrame) -> DataFrame:
    """All turns in order, each conversation behind one row with its audit."""
    rows = keyed(turns).withColumn("found", F.lit(None).cast(f"struct<{AUDIT}>"))
    heads = audits(turns).select("conv", F.struct(*[f.split()[0] for f in AUDIT.split(",")]).alias("found"))
    both = rows.unionByName(heads, allowMissingColumns=True).withColumn("body", F.isnull("found"))
    return both.repartition("conv").sortWithinPartitions("conv", "body", *ORDER[1:]).select("conv", "role", "text", "found")


def rewritten(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """``(conv, found, None)`` at the start of a conversation, then ``(conv, role, text)`` for every turn of its repair.

    Holds one conversation's edits and one batch of turns at a time.
    """
    conv, audit, at, role = None, "", 0, 0

    def inserted() -> Iterator[tuple]:
        nonlocal at, role
        while at < len(audit) and audit[at] == "I":
            yield conv, WRITTEN[role], ""
            at, role = at + 1, FOLLOWS[role][WRITTEN[role][0]]

    for batch in batches:
        for key, own, text, found in zip(batch["conv"], batch["role"], batch["text"], batch["found"]):
            if found is not None:
                conv, audit, at, role = key, found["audit"], 0, 0
                yield conv, found, None
                yield from inserted()
                continue
            edit = audit[at]
            at += 1
            if edit == "K":
                yield conv, own, text
                role = FOLLOWS[role][own[0]]
            elif edit == "R":
                yield conv, WRITTEN[role], text
                role = FOLLOWS[role][WRITTEN[role][0]]
            yield from inserted()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns of every conversation: ``conv_id``, ``position`` from 0, ``role`` and ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns
    are read by ``turn``, those without one first, ties by role and text (its first 40
    characters, then a hash). A null role or text is one space, and turns without a
    conversation form one. Blank turns and repetitions of an
    earlier role and text go; other turns are kept, rewritten or deleted, and empty ones
    inserted, at the least cost (see the constants). A text that does not end with a full stop,
    exclamation or question mark counts as cut off and is costly to keep.
    """

    def repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, position = [], 0
        for conv, role, text in rewritten(batches):
            if text is None:
                position = 0
                continue
            rows.append((conv, position, role, text))
            position += 1
            if len(rows) == 5000:
                yield pd.DataFrame(rows, columns=["conv", "position", "role", "text"])
                rows = []
        yield pd.DataFrame(rows, columns=["conv", "position", "role", "text"])

    out = with_audits(turns).mapInPandas(repaired, "conv string, position bigint, role string, text string")
    return out.select(F.col("conv").cast(turns.schema["conv_id"].dataType).alias("conv_id"), "position", "role", "text")


def conversation_audits(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and edits of its repair, and a checksum of the result.

    ``gaps`` counts turn numbers missing between the first and the last; ``blank``, ``duplicate``
    and ``truncated`` turns by their first fault; ``illegal`` neighbours by role. ``audit`` has a
    letter per edit: keep, rewrite (R), delete, insert. For the order of turns and nulls see
    ``repair_conversations``.
    """
    columns = ["conv", *[field.split()[0] for field in AUDIT.split(",")], "repaired_sha256"]

    def digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, head, digest, turn = [], None, None, ""
        for conv, role, text in rewritten(batches):
            if text is not None:
                digest.update(f"{turn}{role}:{text}".encode())
                turn = "\n"
                continue
            if head:
                rows.append((*head, digest.hexdigest()))
            if len(rows) == 5000:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
            head, digest, turn = (conv, *[role[c] for c in columns[1:-1]]), hashlib.sha256(), ""
        if head:
            rows.append((*head, digest.hexdigest()))
        yield pd.DataFrame(rows, columns=columns)

    out = with_audits(turns).mapInPandas(digested, f"conv string, {AUDIT}, repaired_sha256 string")
    return out.select(F.col("conv").cast(turns.schema["conv_id"].dataType).alias("conv_id"), *columns[1:])
