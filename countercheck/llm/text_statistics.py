"""Language-agnostic, document-level statistics on text composition and repetition."""

import string

import numpy as np
import pyarrow as pa

from countercheck.llm.arrays import (
    lengths_to_segment_ids,
    segment_sums,
    run_offsets,
    splitmix64,
)
from countercheck.llm.texts import WHITE_SPACE, Segments, TextBlock, byte_class

_NON_ASCII = bytes(range(128, 256))
_LETTERS = byte_class(string.ascii_letters.encode() + _NON_ASCII)
_UPPER = byte_class(string.ascii_uppercase.encode())
_SENTENCE_ENDS = byte_class(b".!?")
_BULLETS = byte_class(b"-*#>")
_LINE_BREAKS = byte_class(b"\r\n")
_BYTE_CLASSES = {
    "lower": byte_class(string.ascii_lowercase.encode()),
    "upper": _UPPER,
    "digit": byte_class(string.digits.encode()),
    "space": WHITE_SPACE,
    "line_break": _LINE_BREAKS,
    "full_stop": byte_class(b"."),
    "comma": byte_class(b",;:"),
    "exclamation": byte_class(b"!?"),
    "bracket": byte_class(b"()[]{}<>"),
    "symbol": byte_class(b"#$%&*+/=@\\^_`|~"),
    "non_ascii": byte_class(_NON_ASCII),
}


def compute_text_statistics(block: TextBlock) -> dict[str, np.ndarray]:
    """Return per-text statistics keyed by name. Ratios with a zero denominator are 0."""
    sizes = np.diff(block.bounds)
    words = block.split(WHITE_SPACE)
    lines = block.split(_LINE_BREAKS)
    n_words = np.diff(words.bounds)
    n_lines = np.diff(lines.bounds)
    histograms = np.bincount(
        lengths_to_segment_ids(sizes) * 256 + block.data, minlength=256 * len(sizes)
    )
    byte_shares = histograms.reshape(-1, 256) / np.maximum(sizes, 1)[:, None]

    word_hashes = block.lower().hashes(words)
    is_text_boundary = np.zeros(len(word_hashes) + 1, bool)
    is_text_boundary[words.bounds] = True
    next_hashes = np.where(is_text_boundary[1:], np.uint64(0), np.roll(word_hashes, -1))
    distinct_word_share, top_word_share = _repetition_ratios(word_hashes, words)
    distinct_bigram_share, top_bigram_share = _repetition_ratios(
        splitmix64(word_hashes) + next_hashes, words
    )
    distinct_line_share, top_line_share = _repetition_ratios(block.hashes(lines), lines)

    def mean(values: np.ndarray, segments: Segments) -> np.ndarray:
        return segment_sums(values, segments.bounds) / np.maximum(
            np.diff(segments.bounds), 1
        )

    def last_bytes(segments: Segments) -> np.ndarray:
        return block.data[segments.starts + segments.lengths - 1]

    return {
        "bytes": sizes,
        "words": n_words,
        "lines": n_lines,
        **{
            f"{name}_share": byte_shares[:, mask].sum(axis=1)
            for name, mask in _BYTE_CLASSES.items()
        },
        "byte_entropy": -(byte_shares * np.log2(np.maximum(byte_shares, 1e-300))).sum(
            axis=1
        ),
        "word_length": mean(words.lengths, words),
        "short_word_share": mean(words.lengths <= 3, words),
        "long_word_share": mean(words.lengths >= 20, words),
        "capitalised_word_share": mean(_UPPER[block.data[words.starts]], words),
        "plain_word_share": mean(_LETTERS[last_bytes(words)], words),
        "doubled_word_share": mean(word_hashes == next_hashes, words),
        "distinct_word_share": distinct_word_share,
        "top_word_share": top_word_share,
        "distinct_pair_share": distinct_bigram_share,
        "top_pair_share": top_bigram_share,
        "line_length": mean(lines.lengths, lines),
        "short_line_share": mean(lines.lengths < 30, lines),
        "finished_line_share": mean(_SENTENCE_ENDS[last_bytes(lines)], lines),
        "bullet_line_share": mean(_BULLETS[block.data[lines.starts]], lines),
        "distinct_line_share": distinct_line_share,
        "top_line_share": top_line_share,
    }


def feature_matrix(texts: pa.Array) -> np.ndarray:
    """Return the `compute_text_statistics` features as a matrix with one row per text.

    The column must be non-empty. Null text is treated as empty.
    """
    blocks = TextBlock.of(texts).parts()
    rows = [
        np.column_stack(list(compute_text_statistics(block).values()))
        for block in blocks
    ]
    return np.concatenate(rows).astype(np.float32)


def _repetition_ratios(
    hashes: np.ndarray, segments: Segments
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct-segment ratio and the share of its most frequent segment."""
    counts = np.diff(segments.bounds)
    text_indices = lengths_to_segment_ids(counts)
    # Pack the text index into the key's top bits so a single sort covers every text in the block.
    runs = run_offsets(np.sort(text_indices.view(np.uint64) << 48 | hashes >> 16))
    top_counts = np.zeros(len(counts), np.int64)
    np.maximum.at(top_counts, text_indices[runs[:-1]], np.diff(runs))
    distinct_counts = np.diff(np.searchsorted(runs, segments.bounds))
    return distinct_counts / np.maximum(counts, 1), top_counts / np.maximum(counts, 1)
