"""Jaro-Winkler name similarity (Winkler, 1990), computed within a task on one tile of bounded size."""

from collections import Counter
from collections.abc import Iterator, Sequence
from os.path import commonprefix

import numpy as np

PREFIX_CHARS = 4
PREFIX_WEIGHT = 0.1
PREFIX_BOOST_THRESHOLD = 0.7

_CHARACTER_BUCKETS = 509
_PROBE_BATCH_SIZE = 32


def jaro_winkler_score(left: str, right: str) -> int:
    """Return the Jaro-Winkler similarity from 0 to 100, rounded down, or 0 if either string is empty."""
    match_window = max(max(len(left), len(right)) // 2 - 1, 0)
    match_positions: list[int] = []
    search_start: dict[str, int] = {}
    for index, char in enumerate(left):
        position = right.find(
            char,
            max(index - match_window, search_start.get(char, 0)),
            index + match_window + 1,
        )
        if position >= 0:
            match_positions.append(position)
            search_start[char] = position + 1
    if not match_positions:
        return 0
    num_matches = len(match_positions)
    transpositions = (
        sum(
            right[a] != right[b]
            for a, b in zip(match_positions, sorted(match_positions))
        )
        // 2
    )
    similarity = (
        num_matches / len(left)
        + num_matches / len(right)
        + (num_matches - transpositions) / num_matches
    ) / 3
    if similarity > PREFIX_BOOST_THRESHOLD:
        prefix_len = len(commonprefix([left[:PREFIX_CHARS], right[:PREFIX_CHARS]]))
        similarity += prefix_len * PREFIX_WEIGHT * (1 - similarity)
    return int(100 * similarity + 1e-9)


def score_upper_bound_sql(
    num_matches: str, left_len: str, right_len: str, prefix_len: str
) -> str:
    """Build SQL for an upper bound on the score of two non-empty names, assuming no transpositions."""
    jaro = f"(({num_matches}) * (1 / {left_len} + 1 / {right_len}) + 1) / 3"
    return f"floor(100 - 100 * (1 - {jaro}) * (1 - {PREFIX_WEIGHT}D * ({prefix_len})) + 1e-6)"


def _character_counts(names: Sequence[str]) -> np.ndarray:
    """Build hashed count vectors whose dot product is an upper bound on the number of shared characters."""
    counts = np.zeros((len(names), _CHARACTER_BUCKETS), dtype=np.float32)
    for row, name in enumerate(names):
        for char, count in Counter(name).items():
            for occurrence in range(count):
                counts[row, (ord(char) + 131 * occurrence) % _CHARACTER_BUCKETS] += 1
    return counts


def _prefix_codes(names: Sequence[str]) -> np.ndarray:
    """Dictionary-encode name prefixes, with one row per prefix length. Equal prefixes share a code."""
    codes: dict[str, int] = {}
    lengths = range(1, PREFIX_CHARS + 1)
    return np.array(
        [
            [codes.setdefault(name[:length], len(codes)) for name in names]
            for length in lengths
        ],
        np.int32,
    )


def _score_upper_bounds(
    probes: Sequence[str], candidates: Sequence[str]
) -> Iterator[np.ndarray]:
    """Yield each probe's score upper bound per candidate, assuming all shared characters match in order."""
    names = [*probes, *candidates]
    right = slice(len(probes), None)
    counts = _character_counts(names)
    prefixes = _prefix_codes(names)
    counts = counts[:, counts[right].any(axis=0)]
    weights = np.array([1 / max(len(name), 1) for name in names], np.float32)
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        left = slice(start, min(start + _PROBE_BATCH_SIZE, len(probes)))
        overlap = counts[left] @ counts[right].T
        jaro = (overlap * (weights[left, None] + weights[right]) + (overlap > 0)) / 3
        prefix_len = (prefixes[:, left, None] == prefixes[:, None, right]).sum(
            axis=0, dtype=np.uint8
        )
        # Add a small margin to allow for float32 rounding error.
        yield from np.floor(
            100 * (jaro + prefix_len * np.float32(PREFIX_WEIGHT) * (1 - jaro)) + 0.01
        )


def best_matches(
    probes: Sequence[str], candidates: Sequence[str]
) -> list[tuple[int, int]]:
    """Return the best score and candidate index for each probe, breaking ties by lowest index.

    Candidates are scored in descending order of upper bound, stopping once none can beat the best match.
    Usually only a few need scoring, regardless of the number of candidates.
    """
    matches = []
    for probe, upper_bounds in zip(probes, _score_upper_bounds(probes, candidates)):
        best_index = int(upper_bounds.argmax())
        best_score = jaro_winkler_score(probe, candidates[best_index])
        candidate_indices = np.flatnonzero(upper_bounds >= best_score)
        for index in candidate_indices[
            np.argsort(-upper_bounds[candidate_indices], kind="stable")
        ][1:].tolist():
            if (upper_bounds[index], -index) < (best_score, -best_index):
                break
            score = jaro_winkler_score(probe, candidates[index])
            if (score, -index) > (best_score, -best_index):
                best_score, best_index = score, index
        matches.append((best_score, best_index))
    return matches
