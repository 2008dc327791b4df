"""Invented prose for the tests of the text operators."""

from __future__ import annotations

import random


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Invented words in lines of ten; the same seed gives the same text."""
    pick = random.Random(seed)
    made = ["".join(pick.choice("bdfgklmnprst") + pick.choice("aeiou") for _ in range(3)) for _ in range(vocabulary if seed < 0 else 0)]
    base = random.Random(7)
    made = made or ["".join(base.choice("bdfgklmnprst") + base.choice("aeiou") for _ in range(3)) for _ in range(vocabulary)]
    out = [pick.choice(made) for _ in range(words)]
    return "\n".join(" ".join(out[k : k + 10]) for k in range(0, words, 10))
