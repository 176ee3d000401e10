"""Brute-force reference implementations of the operators, in pure Python."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations, pairwise

from tests.llm.support import words_of


def shingles(text: str | None, n_words: int) -> frozenset:
    words = words_of((text or "").encode().lower().decode())
    starts = range(max(len(words) - n_words + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + n_words]) for start in starts)


def find_jaccard_pairs(
    sets: Sequence[frozenset], min_percent: int
) -> list[tuple[int, int]]:
    pairs = combinations([index for index, items in enumerate(sets) if items], 2)
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= min_percent * len(sets[a] | sets[b])
    ]


def find_connected_components(
    n_nodes: int, edges: Sequence[tuple[int, int]]
) -> list[int]:
    roots = list(range(n_nodes))
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def spelling_groups(
    occurrences: Iterable[str | None], min_length: int = 6, min_count: int = 5
) -> list[dict]:
    """Group spelling variants, finding each word's neighbors by enumerating all single-character edits."""
    all_counts = Counter(
        word for word in occurrences if word and len(word) >= min_length
    )
    counts = {word: n for word, n in all_counts.items() if n >= min_count}
    alphabet = {"", *"".join(counts)}
    neighbors = {}
    for word in counts:
        splits = [
            (word[:i], word[i + n_deleted :])
            for i in range(len(word) + 1)
            for n_deleted in (0, 1)
        ]
        edits = (
            prefix + char + suffix for prefix, suffix in splits for char in alphabet
        )
        neighbors[word] = sorted(
            set(filter(counts.get, edits)) - {word},
            key=lambda other: (-counts[other], other),
        )
    forms = {
        word: others[0]
        for word, others in neighbors.items()
        if others and counts[others[0]] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        {
            "word": word,
            "form": forms.get(word),
            "root": find_root(word),
            "n": n,
            "n_near": len(neighbors[word]),
            "form_n": counts.get(forms.get(word)),
        }
        for word, n in counts.items()
    ]


def find_turn_violations(turns: Sequence[tuple[str, str]]) -> list[str | None]:
    def find_violation(index: int, role: str, text: str) -> str | None:
        if not words_of(text):
            return "blank"
        if (role, text) in turns[:index]:
            return "duplicate"
        return None if words_of(text)[-1][-1] in ".!?" else "truncated"

    return [find_violation(index, *row) for index, row in enumerate(turns)]


def find_min_cost_repair(
    turns: Sequence[tuple[str, str]],
) -> tuple[int, str, tuple[tuple[str, str], ...]]:
    """Return the cost, edit script and turns of the cheapest valid repair.

    Uses uniform-cost search, breaking ties by edit script.
    """
    violations = find_turn_violations(turns)
    queue = [(0, "", (), 0)]
    visited = set()
    while True:
        cost, audit, repaired, index = heapq.heappop(queue)
        role_codes = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", role_codes)
            or (index, role_codes[-1:]) in visited
        ):
            continue
        visited.add((index, role_codes[-1:]))
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, repaired
        edits = [(3, "I", [(role, "")], 0) for role in ("user", "assistant")]
        if index < len(turns):
            edits.append((4, "D", [], 1))
            if violations[index] in (None, "truncated"):
                penalty = 3 if violations[index] else 0
                edits.append((penalty, "K", [turns[index]], 1))
                edits += [
                    (3 + penalty, "R", [(role, turns[index][1])], 1)
                    for role in ("user", "assistant")
                ]
        for edit_cost, op_code, new_turns, n_consumed in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + op_code,
                    (*repaired, *new_turns),
                    index + n_consumed,
                ),
            )


def build_repair_reports(
    turns: Sequence[tuple], expected_ids: Iterable[int] = ()
) -> list[dict]:
    """Build one repair report per conversation from (conv_id, turn, role, text) rows."""
    reports = []
    for conv_id in {*(row[0] for row in turns), *expected_ids}:
        rows = [
            (turn, role or "", text or "")
            for row_conv_id, turn, role, text in turns
            if row_conv_id == conv_id
        ]
        messages = [
            row[1:]
            for row in sorted(
                rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1:])
            )
        ]
        turn_numbers = {row[0] for row in rows} - {None}
        violations, (cost, audit, repaired) = Counter(
            find_turn_violations(messages)
        ), find_min_cost_repair(messages)
        report = {
            "conv_id": conv_id,
            "gaps": (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            **{
                violation: violations[violation]
                for violation in ("blank", "duplicate", "truncated")
            },
            "illegal": sum(
                prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
                for prev, curr in pairwise(messages)
            ),
            "cost": cost,
            "audit": audit,
            "repaired_sha256": hashlib.sha256(
                "\n".join(map(":".join, repaired)).encode()
            ).hexdigest(),
        }
        reports.append(report)
    return reports
