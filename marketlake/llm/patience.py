"""Alignment of two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the (text, template) index pairs of matching words, ascending on both sides.

    The anchors are the longest common subsequence of the words that occur exactly once on each side. Each gap between
    anchors is aligned the same way, after extending the adjacent matches into it. A gap with no unique word is
    anchored on the first occurrence of its rarest shared word.
    """
    pairs: list[Pair] = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        (text_lo, tmpl_lo), (text_hi, tmpl_hi) = gaps.pop()
        while (
            text_lo >= 0
            and text_lo + 1 < text_hi
            and tmpl_lo + 1 < tmpl_hi
            and text[text_lo + 1] == template[tmpl_lo + 1]
        ):
            text_lo, tmpl_lo = text_lo + 1, tmpl_lo + 1
            pairs.append((text_lo, tmpl_lo))
        while (
            text_hi < len(text)
            and text_lo + 1 < text_hi
            and tmpl_lo + 1 < tmpl_hi
            and text[text_hi - 1] == template[tmpl_hi - 1]
        ):
            text_hi, tmpl_hi = text_hi - 1, tmpl_hi - 1
            pairs.append((text_hi, tmpl_hi))
        relative_anchors = _find_anchors(
            text[text_lo + 1 : text_hi], template[tmpl_lo + 1 : tmpl_hi]
        )
        if anchors := [(text_lo + 1 + i, tmpl_lo + 1 + j) for i, j in relative_anchors]:
            pairs += anchors
            gaps += zip([(text_lo, tmpl_lo), *anchors], [*anchors, (text_hi, tmpl_hi)])
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence of `pairs` whose second elements increase, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = [()]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    subsequence, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _find_anchors(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    if not text or not template:
        return []
    text_counts = Counter(text)
    template_counts = Counter(template)
    shared_counts = {
        word: count + text_counts[word]
        for word, count in template_counts.items()
        if word in text_counts
    }
    if unique_positions := {
        word: j for j, word in enumerate(template) if shared_counts.get(word) == 2
    }:
        return longest_increasing_subsequence(
            [
                (i, unique_positions[word])
                for i, word in enumerate(text)
                if word in unique_positions
            ]
        )
    if not shared_counts:
        return []
    rarest_word = min(shared_counts, key=shared_counts.get)
    return [(text.index(rarest_word), template.index(rarest_word))]
