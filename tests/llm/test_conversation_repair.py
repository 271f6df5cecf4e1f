"""Repairs against a search over all edits, on turns made up for the test."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from quarry.llm import conversation_repair

SCHEMA = "conv_id bigint, turn int, role string, text string, cost string, head int"


def first_cheapest(turns):
    """Cheapest edits for ``(role, fault)`` turns by best-first search over whole edit strings."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if not re.fullmatch("s?(ua)*u?", roles) or edits.endswith("III"):
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 5, edits + "I", at, roles + role))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                heapq.heappush(heap, (cost + more, edits + "K", at + 1, roles + role[0]))
                for new in "ua":
                    heapq.heappush(heap, (cost + 1 + more, edits + "R", at + 1, roles + new))


def expected(rows):
    """Faults, edits and repaired turns of one conversation."""
    rows = [(t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda x: (*x[:3], x[3][:40], hashlib.sha256(x[3].encode()).digest()))
    seen, turns = set(), []
    for _, _, role, text in rows:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, fault))
    cost, edits = first_cheapest(turns)
    out, left, last = [], list(rows), ""
    for edit in edits:
        new = "assistant" if last == "u" else "user"
        _, _, role, text = ("", "", "", "") if edit == "I" else left.pop(0)
        if edit != "D":
            out.append((role if edit == "K" else new, text))
            last = out[-1][0][0]
    numbers = [t for known, t, *_ in rows if known]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    count = lambda fault: sum(f == fault for _, f in turns)
    illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, edits), out


def conversations(seed, n=150):
    rng = random.Random(seed)
    out = []
    for conv in [None, *range(n)]:
        for turn in range(rng.randint(1, 8)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            text = rng.choice(["Yes.", "No! \n", "Why?", "cut of", "", " \t", None, f"Number {turn}.", "é" * 50 + f"{turn}."])
            out += [(conv, rng.choice([turn, turn, turn + 3, None]), role, text, "x", 1)] * rng.choice([1, 1, 1, 2, 3])
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("seed", [0, 1])
def test_repairs(spark, seed):
    rows = conversations(seed)
    by_conv = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        by_conv[conv].append((turn, role, text))
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repair.conversation_audits(table).collect()}
    repaired = defaultdict(list)
    for r in sorted(conversation_repair.repair_conversations(table).collect(), key=lambda r: r.position):
        assert r.position == len(repaired[r.conv_id])
        repaired[r.conv_id].append((r.role, r.text))
    assert found.keys() == by_conv.keys()
    for conv, turns in by_conv.items():
        audit, result = expected(turns)
        assert repaired.get(conv, []) == result
        assert found[conv] == (*audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in result).encode()).hexdigest())


def test_one_conversation_over_many_tasks(spark):
    turns = spark.range(50_000).selectExpr(
        "7L conv_id", "id * 2 turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, if(id = 30001, '', '.')) text"
    )
    (row,) = conversation_repair.conversation_audits(turns.repartition(16)).collect()
    assert row.asDict() | {"audit": 0, "repaired_sha256": 0} == {
        "conv_id": 7, "gaps": 49_999, "blank": 0, "duplicate": 0, "truncated": 1, "illegal": 0, "cost": 4, "audit": 0, "repaired_sha256": 0,
    }
    assert row.audit == "K" * 30_000 + "DD" + "K" * 19_998


def test_empty_table(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.conversation_audits(nothing).collect() == conversation_repair.repair_conversations(nothing).collect() == []
