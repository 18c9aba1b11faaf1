"""Levenshtein distance between two strings."""

import math
from collections import defaultdict
from collections.abc import Mapping
from os.path import commonprefix

import numpy as np

_ANCHOR_LENGTH = 16
_COLUMNS_PER_CHECK = 32
# Below this many pairs, vectorizing is barely faster than comparing them one at a time.
_MIN_BATCH_SIZE = 48


def within_edits(left: str, right: str, max_edits: int) -> bool:
    """Return whether the strings differ by at most `max_edits` insertions, deletions or substitutions."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    left, right = _strip_common_affixes(left, right)
    return (
        _upper_bound(left, right) <= max_edits
        or edit_distance(left, right, max_edits) <= max_edits
    )


def batch_within_edits(pairs: Mapping[int, tuple[str, str, int]]) -> dict[int, bool]:
    """Evaluate `within_edits` for pairs that cheap bounds decide or that batch by similar threshold. Omit the rest."""
    results, batches = {}, defaultdict(dict)
    for pair_id, (left, right, max_edits) in pairs.items():
        left, right = sorted(_strip_common_affixes(left, right), key=len)
        if len(right) - len(left) > max_edits:
            results[pair_id] = False
        elif _upper_bound(left, right) <= max_edits:
            results[pair_id] = True
        else:
            batches[max_edits.bit_length()][pair_id] = left, right, max_edits
    for batch in batches.values():
        if len(batch) >= _MIN_BATCH_SIZE:
            results.update(
                zip(batch, _banded_within_edits(list(batch.values())).tolist())
            )
    return results


def edit_distance(left: str, right: str, max_edits: float = math.inf) -> int:
    """Return the exact distance (Myers' 1999 bit-parallel algorithm), or exit early with a lower bound above `max_edits`."""
    if not left:
        return len(right)
    char_masks: dict[str, int] = {}
    for position, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    full_mask = (1 << len(left)) - 1
    vertical_pos, vertical_neg = full_mask, 0
    for start in range(0, len(right), _COLUMNS_PER_CHECK):
        # Removing equal-length suffixes from both strings never increases their distance.
        prefix_mask = full_mask >> len(right) - start
        if (
            lower_bound := start
            + (vertical_pos & prefix_mask).bit_count()
            - (vertical_neg & prefix_mask).bit_count()
        ) > max_edits:
            return lower_bound
        for char in right[start : start + _COLUMNS_PER_CHECK]:
            matches = char_masks.get(char, 0)
            diagonal_zero = (
                (((matches & vertical_pos) + vertical_pos) ^ vertical_pos)
                | matches
                | vertical_neg
            )
            horizontal_pos = (vertical_neg | ~(diagonal_zero | vertical_pos)) << 1 | 1
            horizontal_neg = (diagonal_zero & vertical_pos) << 1
            vertical_pos = (
                horizontal_neg | ~(diagonal_zero | horizontal_pos)
            ) & full_mask
            vertical_neg = diagonal_zero & horizontal_pos & full_mask
    return len(right) + vertical_pos.bit_count() - vertical_neg.bit_count()


def _banded_within_edits(pairs: list[tuple[str, str, int]]) -> np.ndarray:
    """Check each (shorter, longer, max_edits) tuple with Ukkonen's (1985) banded algorithm.

    The computation is vectorized with one column per pair, alternating between even and odd diagonals. Both
    strings are padded with the same character at either end, which does not change their distance.
    """
    left_lengths, right_lengths, max_edits = np.array(
        [(len(left), len(right), threshold) for left, right, threshold in pairs]
    ).T
    start_diagonals = (max_edits - right_lengths + left_lengths) // 2
    end_diagonals = start_diagonals + right_lengths - left_lengths
    half_width = int(max_edits.max()) // 2 + 1
    num_steps = int((left_lengths + end_diagonals // 2).max())
    left_reversed, right_padded = np.zeros(
        (2, num_steps + half_width + 1, len(pairs)), np.uint32
    )
    for column, ((left, right, _), start) in enumerate(
        zip(pairs, start_diagonals.tolist())
    ):
        left_reversed[num_steps - len(left) : num_steps, column] = np.frombuffer(
            left[::-1].encode("utf-32-le"), np.uint32
        )
        right_padded[start : start + len(right), column] = np.frombuffer(
            right.encode("utf-32-le"), np.uint32
        )
    # The first and last rows are sentinels bordering the band, with a cost above every threshold.
    costs = np.abs(np.arange(-1, 2 * half_width + 1)[:, None] - start_diagonals).astype(
        np.min_scalar_type(4 * half_width + 2)
    )
    costs[[0, -1]] = 2 * half_width
    odd, even = costs[::2].copy(), costs[1::2].copy()
    phases = [(even[:-1], odd[:-1], odd[1:]), (odd[1:], even[:-1], even[1:])]
    for step in range(num_steps):
        left_chars = left_reversed[num_steps - step - 1 :][:half_width]
        for start, (current, below, above) in enumerate(phases, step):
            current += (left_chars != right_padded[start : start + half_width]).view(
                np.uint8
            )
            np.minimum(current, np.minimum(below, above) + 1, out=current)
    costs[::2], costs[1::2] = odd, even
    return costs[end_diagonals + 1, np.arange(len(pairs))] <= max_edits


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    prefix_length = len(commonprefix([left, right]))
    suffix_length = len(
        commonprefix([left[prefix_length:][::-1], right[prefix_length:][::-1]])
    )
    return (
        left[prefix_length : len(left) - suffix_length],
        right[prefix_length : len(right) - suffix_length],
    )


def _upper_bound(left: str, right: str) -> int:
    """Bound the distance by recursively splitting at common substrings. This is a fast path for long near-duplicates."""
    if len(left) >= 2 * _ANCHOR_LENGTH:
        for left_split in (len(left) // 2, len(left) // 3, len(left) // 4):
            right_split = right.find(
                left[left_split : left_split + _ANCHOR_LENGTH],
                max(left_split - abs(len(left) - len(right)) - 4 * _ANCHOR_LENGTH, 0),
            )
            if right_split >= 0:
                halves = (left[:left_split], right[:right_split]), (
                    left[left_split:],
                    right[right_split:],
                )
                return sum(
                    _upper_bound(*_strip_common_affixes(*half)) for half in halves
                )
    return max(len(left), len(right))
