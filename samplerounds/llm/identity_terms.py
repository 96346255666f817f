"""Generate counterfactual sentences by swapping identity terms."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

# Neutral identity terms. Terms on the same line can be substituted for each other.
IDENTITY_GROUPS = tuple(
    tuple(line.split())
    for line in (
        "atheist buddhist catholic christian hindu jewish muslim protestant sikh",
        "atheists buddhists catholics christians hindus jews muslims protestants sikhs",
        "bisexual gay heterosexual homosexual lesbian queer straight transgender",
        "african american arab asian black chinese european hispanic indian latino mexican white",
        "africans americans arabs asians europeans indians latinos mexicans",
        "female male nonbinary",
        "boy girl man woman",
        "boys girls men women",
        "citizens foreigners immigrants locals refugees",
        "blind deaf disabled elderly young",
    )
)

_SENTENCE_END_PATTERN = re.compile(r"(?<=[.!?])\s+|\n")


class IdentityTermSwapper:
    """Finds identity terms in a text and replaces them with other terms from the same group."""

    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_GROUPS):
        self._places = {
            term: (group, index) for group in groups for index, term in enumerate(group)
        }
        self.pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, self._places))})\b"
        self._terms = re.compile(self.pattern)

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield lowercase (sentence, counterfactual) pairs for sentences with identity terms."""
        for sentence in dict.fromkeys(_SENTENCE_END_PATTERN.split(text.lower())):
            terms = filter(self._places.__contains__, self._terms.findall(sentence))
            for shift in range(
                1, max((len(self._places[term][0]) for term in terms), default=0)
            ):
                yield sentence, self._shifted(sentence, shift)

    def _shifted(self, sentence: str, shift: int) -> str:
        def replace_term(match: re.Match) -> str:
            group, index = self._places.get(match[0], ([match[0]], 0))
            return group[(index + shift) % len(group)]

        return self._terms.sub(replace_term, sentence)
