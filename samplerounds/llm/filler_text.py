"""Generate pronounceable filler text to surround the labelled spans in the starter examples."""

from __future__ import annotations

from functools import cache
from random import Random

_ONSETS = ("", "", *"b c ch d f g h j k l m n p qu r s sh st t th v w wh z".split())
_RIMES = "a an at e ed en er es i ie in ing ion o on or ou u um y".split()


def generate_filler_word(rng: Random, n_syllables: int) -> str:
    """Generate a random lowercase pseudoword."""
    return "".join(rng.choice(_ONSETS) + rng.choice(_RIMES) for _ in range(n_syllables))


def generate_filler_text(rng: Random, n_words: int) -> str:
    """Generate space-separated pseudowords of one to three syllables each."""
    return " ".join(rng.choices(_build_vocabulary(), k=n_words))


@cache
def _build_vocabulary() -> list[str]:
    rng = Random(0)
    return [generate_filler_word(rng, rng.randint(1, 3)) for _ in range(4000)]
