"""Front coding and loser-tree merging for sorted runs of byte strings.

Front coding reduces shuffle size. Both algorithms track the longest common prefix (LCP) length of
each string and its predecessor (Bingmann, Sanders and Schimek, "Communication-Efficient String
Sorting").
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from countercheck.llm.arrays import lengths_to_offsets, lengths_to_segment_ids

_EXHAUSTED = -1


def string_lengths(strings: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(len, strings), np.int64, len(strings))


def common_prefix_lengths(strings: Sequence[bytes]) -> np.ndarray:
    """Return the LCP array: the number of leading bytes each string shares with its predecessor."""
    lengths = string_lengths(strings)
    width = lengths.max(initial=0) + 1
    padded = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, -1] = True
    lcps = np.zeros(len(strings), np.int64)
    lcps[1:] = np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )
    return lcps


def front_code(strings: Sequence[bytes], lcps: np.ndarray) -> bytes:
    """Concatenate the strings, omitting the prefix each one shares with its predecessor."""
    return b"".join([string[lcp:] for string, lcp in zip(strings, lcps.tolist())])


def front_decode(encoded: bytes, lcps: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """Reconstruct the strings encoded by `front_code`."""
    strings, string = [], b""
    suffix_ranges = pairwise(lengths_to_offsets(lengths - lcps).tolist())
    for lcp, (start, end) in zip(lcps.tolist(), suffix_ranges):
        string = string[:lcp] + encoded[start:end]
        strings.append(string)
    return strings


def compare_from(first: bytes, second: bytes, known: int) -> tuple[bool, int]:
    """Return whether `first` sorts before `second`, and their LCP length.

    The leading `known` bytes are assumed to be equal and are skipped.
    """
    end = min(len(first), len(second))
    if known < end and first[known] != second[known]:
        return first[known] < second[known], known
    left = int.from_bytes(first[known:end])
    right = int.from_bytes(second[known:end])
    if left == right:
        return len(first) < len(second), end
    return left < right, end - ((left ^ right).bit_length() + 7) // 8


def merge_runs(
    strings: Sequence[bytes], lcps: np.ndarray, run_lengths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the non-empty sorted runs concatenated in `strings` using an LCP-aware loser tree.

    Returns the string indices in sorted order and the LCP array for that order.

    Each node stores the loser of its last comparison and that loser's LCP with the winner. All LCPs
    on the path from the last output to the root are therefore relative to that output, so the
    string with the longer LCP sorts first and no bytes need to be read. Strings are compared only
    when their LCPs tie, starting after the common prefix.
    """
    n_runs = len(run_lengths)
    offsets = lengths_to_offsets(run_lengths)
    leaf_parents = ((lengths_to_segment_ids(run_lengths) + n_runs) // 2).tolist()
    next_lcps = np.append(lcps[1:], 0).astype(np.int64)
    next_lcps[offsets[1:] - 1] = _EXHAUSTED
    next_lcps = next_lcps.tolist()

    losers, loser_lcps = [0] * n_runs, [0] * n_runs
    winners = [0] * n_runs + offsets[:-1].tolist()
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        right_wins, loser_lcps[node] = compare_from(strings[right], strings[left], 0)
        winners[node], losers[node] = (right, left) if right_wins else (left, right)

    order, merged_lcps = [], []
    winner, lcp = winners[1], 0
    while lcp != _EXHAUSTED:
        order.append(winner)
        merged_lcps.append(lcp)
        node = leaf_parents[winner]
        lcp = next_lcps[winner]
        winner += 1
        while node:
            other_lcp = loser_lcps[node]
            if other_lcp > lcp:
                losers[node], winner = winner, losers[node]
                loser_lcps[node], lcp = lcp, other_lcp
            elif other_lcp == lcp != _EXHAUSTED:
                other = losers[node]
                other_wins, loser_lcps[node] = compare_from(
                    strings[other], strings[winner], lcp
                )
                if other_wins:
                    losers[node], winner = winner, other
            node >>= 1
    return np.array(order), np.array(merged_lcps)
