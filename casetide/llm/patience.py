"""Patience diff: align two sequences of lines on the lines that are unique in both."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import groupby, pairwise

Lines = Sequence[Hashable]


def find_common_blocks(earlier: Lines, later: Lines) -> list[tuple[int, int, int]]:
    """Return the matching blocks of lines as ``(start in earlier, start in later, length)``.

    The common prefix and suffix are matched first. Between them, lines that occur exactly once on
    each side, in the same order, become anchors. The gaps between anchors are aligned the same way.
    """
    matches = []
    gaps = [(0, len(earlier), 0, len(later))]
    while gaps:
        a_low, a_high, b_low, b_high = gaps.pop()
        while a_low < a_high and b_low < b_high and earlier[a_low] == later[b_low]:
            matches.append((a_low, b_low))
            a_low, b_low = a_low + 1, b_low + 1
        while (
            a_low < a_high
            and b_low < b_high
            and earlier[a_high - 1] == later[b_high - 1]
        ):
            a_high, b_high = a_high - 1, b_high - 1
            matches.append((a_high, b_high))
        if a_low == a_high or b_low == b_high:
            continue
        if relative_anchors := _find_anchors(
            earlier[a_low:a_high], later[b_low:b_high]
        ):
            anchors = [(a_low + a, b_low + b) for a, b in relative_anchors]
            matches += anchors
            gap_bounds = pairwise([(a_low - 1, b_low - 1), *anchors, (a_high, b_high)])
            gaps += [
                (a + 1, next_a, b + 1, next_b)
                for (a, b), (next_a, next_b) in gap_bounds
            ]

    blocks = []
    for _, run in groupby(
        enumerate(sorted(matches)), lambda m: (m[1][0] - m[0], m[1][1] - m[0])
    ):
        (_, start), *rest = run
        blocks.append((*start, len(rest) + 1))
    return blocks


def _find_anchors(earlier: Lines, later: Lines) -> list[tuple[int, int]]:
    """Return ordered index pairs of unique common lines, falling back to the first common line."""
    earlier_counts = Counter(earlier)
    later_counts = Counter(later)
    first_index = {line: a for a, line in reversed(list(enumerate(earlier)))}
    common = [
        (first_index[line], b) for b, line in enumerate(later) if line in first_index
    ]
    unique = [
        (a, b)
        for a, b in common
        if earlier_counts[later[b]] == later_counts[later[b]] == 1
    ]
    return _longest_increasing_subsequence(unique) or common[:1]


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing first elements, using patience sorting."""
    pile_tops, piles = [], []
    for pair in pairs:
        index = bisect_left(pile_tops, pair[0])
        pile_tops[index : index + 1] = [pair[0]]
        piles[index : index + 1] = [(pair, piles[index - 1] if index else None)]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
