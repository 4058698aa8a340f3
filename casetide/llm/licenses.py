"""Fuzzy detection of short licence notices, tolerant of typos and OCR errors.

A notice that allows ``k`` edits is split into ``k + 1`` seeds. By the pigeonhole principle, at
least one seed matches exactly, so a single Aho-Corasick pass finds every candidate. The much slower
fuzzy matching only runs on a small window around each candidate.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame

from casetide.llm.rows import with_fields
from casetide.llm.tasks import map_text_slices

WORD = regex.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
# Lowercases A-Z and replaces every non-alphanumeric ASCII character with a space.
NORMALIZATION_TABLE = bytes(
    byte if WORD.match(chr(byte)) else 32 for byte in range(256)
).lower()
SCAN_SCHEMA = (
    "n_words bigint, notices array<struct<label: string, phrase: string, edits: int, "
    "similarity: double, word: bigint, start: bigint, end: bigint>>"
)


def _words(text: bytes) -> list[bytes]:
    return text.translate(NORMALIZATION_TABLE).split()


@dataclass(frozen=True)
class Notice:
    """A lowercase phrase to search for and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int

    def __post_init__(self):
        if b" ".join(_words(self.phrase.encode())).decode() != self.phrase:
            raise ValueError(
                f"Write {self.phrase!r} as lower-case words with single spaces"
            )
        if not 0 <= self.max_edits < len(self.phrase):
            raise ValueError(f"{self.phrase!r} is too short for {self.max_edits} edits")

    def seeds(self) -> Iterator[tuple[int, str]]:
        """Yield ``(offset, seed)`` pairs. Any match contains at least one seed unchanged."""
        num_seeds = self.max_edits + 1
        for start, end in pairwise(
            len(self.phrase) * i // num_seeds for i in range(num_seeds + 1)
        ):
            yield start, self.phrase[start:end]


# Names of the most common licences.
BASE_NOTICES = (
    Notice("gpl", "gnu general public license", 3),
    Notice("apache", "apache license", 2),
    Notice("cc-by", "cc by", 0),
    Notice("mit", "mit license", 1),
)
# The base notices plus other licence names, opening phrases and rights statements.
NOTICES = (
    *BASE_NOTICES,
    Notice("agpl", "gnu affero general public license", 3),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("bsd", "bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 5),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("cc0", "cc0 1 0 universal", 1),
    Notice("public-domain", "released into the public domain", 3),
    Notice("all-rights-reserved", "all rights reserved", 2),
)


def with_notices(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, text: str = "text"
) -> DataFrame:
    """Add ``n_words`` and ``notices``, an array of all notice matches in the full text.

    A word is a run of ASCII alphanumeric or non-ASCII characters. Matching ignores ASCII case and
    differences in word separators. Each match spans whole words and includes its ``label``,
    ``phrase``, ``edits``, ``similarity``, the index of its first ``word``, and its ``start`` and
    exclusive ``end`` character offsets. When matches of the same phrase overlap, the one with the
    fewest edits is kept, with ties broken by earliest position.

    Null and empty texts have no words or notices. Rows are scanned independently, without a
    shuffle, so duplicates are kept. Other columns are preserved unless an output column overwrites
    them. Empty input returns no rows.
    """
    if not (notices := tuple(notices)):
        raise ValueError("Give at least one notice")

    def scan_batch(texts):
        return list(map(_get_scanner(notices).scan, texts.to_pylist()))

    return with_fields(docs, map_text_slices(text, SCAN_SCHEMA, scan_batch))


class _Match(NamedTuple):
    edits: int
    start: int
    end: int


class NoticeScanner:
    """Searches one text at a time for a set of notices."""

    def __init__(self, notices: Sequence[Notice]):
        self._seeds = ahocorasick.Automaton()
        for notice in notices:
            for offset, seed in notice.seeds():
                entries = self._seeds.get(seed, ())
                self._seeds.add_word(seed, (*entries, (notice, offset + len(seed) - 1)))
        self._seeds.make_automaton()
        self._patterns = {
            notice: [
                regex.compile(f"(?:{regex.escape(notice.phrase)}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
            for notice in notices
        }

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and the matches in text order, conforming to ``SCAN_SCHEMA``."""
        words = _words(text)
        normalized = f" {b' '.join(words).decode(errors='replace')} "
        candidates: dict[Notice, set[int]] = {}
        for end_index, entries in self._seeds.iter(normalized):
            for notice, end_offset in entries:
                candidates.setdefault(notice, set()).add(end_index - end_offset)

        matches = [
            (match, notice)
            for notice, starts in candidates.items()
            for match in self._verified(normalized, notice, starts)
        ]
        return len(words), (
            _resolve_match_positions(text, normalized, matches) if matches else []
        )

    def _verified(
        self, normalized: str, notice: Notice, starts: set[int]
    ) -> Iterator[_Match]:
        """Yield the best non-overlapping, whole-word matches near the candidate start offsets."""
        max_edits = notice.max_edits
        patterns = self._patterns[notice]
        spans = {
            (space_pos + 1, end)
            for start in starts
            for space_pos in _find_nearby_spaces(normalized, start - 1, max_edits)
            for end in _find_nearby_spaces(
                normalized, space_pos + 1 + len(notice.phrase), max_edits
            )
        }
        matches = []
        for start, end in spans:
            if patterns[-1].fullmatch(snippet := normalized[start:end]):
                edits = next(
                    n
                    for n, pattern in enumerate(patterns)
                    if pattern.fullmatch(snippet)
                )
                matches.append(_Match(edits, start, end))

        covered: set[int] = set()
        for match in sorted(matches):
            if covered.isdisjoint(positions := range(match.start, match.end)):
                covered.update(positions)
                yield match


@lru_cache(maxsize=4)
def _get_scanner(notices: tuple[Notice, ...]) -> NoticeScanner:
    return NoticeScanner(notices)


def _find_nearby_spaces(normalized: str, center: int, radius: int) -> list[int]:
    """Return the positions of spaces within ``radius`` characters of ``center``."""
    window = range(max(center - radius, 0), min(center + radius + 1, len(normalized)))
    return [position for position in window if normalized[position] == " "]


def _resolve_match_positions(
    text: bytes, normalized: str, matches: list[tuple[_Match, Notice]]
) -> list[tuple]:
    """Map offsets in the normalized text to word indices and offsets in the original text."""
    spans = [word.span() for word in WORD.finditer(text.decode(errors="replace"))]
    starts = list(accumulate(len(word) + 1 for word in normalized.split(" ")))
    resolved = []
    for match, notice in sorted(
        matches, key=lambda pair: (pair[0].start, pair[1].phrase)
    ):
        first, last = (
            bisect_right(starts, position) - 1 for position in (match.start, match.end)
        )
        similarity = 1 - match.edits / len(notice.phrase)
        location = first, spans[first][0], spans[last][1]
        resolved.append(
            (notice.label, notice.phrase, match.edits, similarity, *location)
        )
    return resolved
