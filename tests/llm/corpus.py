"""Small invented corpora with copies, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, source string, n_chars int, size string, key string"


def rows(seed: int = 0, n: int = 60) -> list[tuple]:
    """Documents in no order: exact and near copies, shared passages, nulls, empty, long and repeated rows.

    The columns ``size`` and ``key`` only clash with names that operators use themselves.
    """
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefghiklmnoprstué") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    prose = lambda k: " ".join(rng.choice(words) for _ in range(k))
    passages = [prose(30) for _ in range(3)]
    texts: list[str | None] = [None, "", " \n\t ", "word", "ein zwei", "na " * 300, prose(5000)]
    while len(texts) < n:
        kind = rng.random()
        text = prose(rng.choice([3, 20, 80, 300]))
        if kind < 0.2:
            text = rng.choice(texts[3:])
        elif kind < 0.4:
            copy = rng.choice(texts[3:]).split(" ")
            copy[rng.randrange(len(copy))] = "changed"
            text = " ".join(copy)
        elif kind < 0.6:
            text = f"{text}\n{rng.choice(passages)}  {prose(10)}"
        texts.append(text)
    rng.shuffle(texts)
    out = [(i * 3 + 1, t, rng.choice(["a", "b", "ü", None]), 0, "x", None) for i, t in enumerate(texts)]
    out += [out[5], (out[7][0], "another text under the same id", None, None, None, None), (None, passages[0], "a", 1, "y", "z")]
    rng.shuffle(out)
    return out
