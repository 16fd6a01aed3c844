"""Small made-up documents with copies, edits, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, token string, group string"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n)]


def made_up_rows() -> list[tuple]:
    """Made up for the tests; the last two columns only clash with names used inside operators."""
    base, passage = prose(1, 300), prose(2, 70)
    edited = base.copy()
    edited[40], edited[200] = "changed", "words"
    half = base[:150] + prose(3, 150)
    texts = {
        1: " ".join(base), 2: " ".join(base), 3: " ".join(edited), 4: " ".join(half),
        5: " ".join(prose(4, 90) + passage + prose(5, 60)), 6: " ".join(prose(6, 30) + passage + prose(7, 99)),
        7: None, 8: "", 9: " \n\t ", 10: "one two", 11: "one two", 12: "a" * 700, 13: "line\n" * 80,
        14: " ".join(prose(8, 30_000)), 15: "Ärger — naïve ▁ text with  spaces 💜 " * 9, 16: " ".join(w.upper() for w in base),
    }
    rows = [(i, t, "en", "s", len(t or ""), "x", "y") for i, t in texts.items()]
    return [*rows, rows[9], (None, " ".join(base), None, None, None, None, None)]
