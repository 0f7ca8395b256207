"""Generate counterfactual sentences that differ from the originals only in their identity terms."""

import re
import zlib
from collections.abc import Iterator, Sequence

# Terms in the same tuple are grammatically interchangeable.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "straight", "queer", "homosexual", "heterosexual"),
    ("male", "female", "transgender", "nonbinary", "cisgender"),
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "hispanic",
        "indigenous",
    ),
    ("american", "mexican", "chinese", "indian", "nigerian", "german", "turkish"),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")


class IdentityTermSwapper:
    """Swaps single-word identity terms for others in the same group, ignoring case."""

    def __init__(self, groups: Sequence[Sequence[str]]):
        normalized_groups = [
            sorted({term.lower() for term in group}) for group in groups
        ]
        self._others = {
            term: [other for other in group if other != term]
            for group in normalized_groups
            for term in group
            if len(group) > 1
        }

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield a lowercased (original, counterfactual) pair for each sentence with an identity term.

        Replacements are selected by a hash of the sentence, so the output is deterministic.
        """
        for sentence in _SENTENCE_PATTERN.findall(text.lower()):
            if not self._others.keys().isdisjoint(_WORD_PATTERN.findall(sentence)):
                yield sentence, self._swap(sentence)

    def _swap(self, sentence: str) -> str:
        sentence_hash = zlib.crc32(sentence.encode())

        def replace_term(match: re.Match) -> str:
            candidates = self._others.get(match[0], [match[0]])
            return candidates[sentence_hash % len(candidates)]

        return _WORD_PATTERN.sub(replace_term, sentence)
