"""Vectorized tokenization and bag-of-words term extraction.

A word is a lowercased run of letters and digits. Its terms are the word itself and its stems.
Stemming is done by truncation, which is language-agnostic and groups rare inflections and compounds
of the same root.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from countercheck.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    lengths_to_segment_ids,
)
from countercheck.llm.texts import TextBlock, byte_class

_ASCII_SEPARATORS = byte_class(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_WORD_PATTERN = re.compile(r"[^\W_]+")
_STEM_LENGTHS = (4, 6)


class TermBags(NamedTuple):
    """Distinct (text, term) pairs: the text at index `owners[i]` contains `terms[numbers[i]]`."""

    terms: pa.Array
    owners: np.ndarray
    numbers: np.ndarray


def iter_term_bags(texts: pa.Array) -> Iterator[TermBags]:
    """Yield the terms of all texts, with one `TermBags` per text block and term form."""
    for words, text_indices, word_ids in _iter_word_occurrences(texts):
        for form in _iter_term_forms(words):
            form = form.dictionary_encode()
            term_ids = form.indices.fill_null(-1).to_numpy()[word_ids]
            yield TermBags(
                form.dictionary,
                *_count_pairs(text_indices[term_ids >= 0], term_ids[term_ids >= 0])[:2]
            )


def term_counts(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, `vocabulary` index, count) arrays, sorted by text and then term."""
    all_text_indices = [np.zeros(0, np.int64)]
    all_term_ids = [np.zeros(0, np.int64)]
    for words, text_indices, word_ids in _iter_word_occurrences(texts):
        for form in _iter_term_forms(words):
            term_ids = pc.index_in(form, vocabulary).fill_null(-1).to_numpy()[word_ids]
            all_text_indices.append(text_indices[term_ids >= 0])
            all_term_ids.append(term_ids[term_ids >= 0])
    return _count_pairs(np.concatenate(all_text_indices), np.concatenate(all_term_ids))


def _iter_term_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their `*`-suffixed stems of each length (null for shorter words)."""
    yield words
    for length in _STEM_LENGTHS:
        stems = pc.utf8_replace_slice(words, length, 1 << 30, "*")
        yield pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)


def _count_pairs(
    text_indices: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = np.unique(text_indices << 32 | term_ids, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _iter_word_occurrences(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield each block's distinct words, plus the text index and word ID of every occurrence.

    Texts are first split on ASCII separators as raw bytes. Only the distinct segments are then
    decoded, lowercased and split on the remaining punctuation.
    """
    text_offset = 0
    for block in TextBlock.of(texts).parts():
        spans = block.split(_ASCII_SEPARATORS)
        segment_bytes = block.data[~_ASCII_SEPARATORS.take(block.data)]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(spans.lengths)),
            pa.py_buffer(segment_bytes),
        ]
        segments = pa.Array.from_buffers(pa.large_binary(), len(spans.starts), buffers)
        segments = segments.dictionary_encode()
        words, starts, counts = _tokenize_segments(segments.dictionary)
        segment_ids = segments.indices.to_numpy()
        text_indices = np.repeat(
            lengths_to_segment_ids(np.diff(spans.bounds)), counts[segment_ids]
        )
        word_ids = words.indices.to_numpy()[
            expand_ranges(starts[segment_ids], counts[segment_ids])
        ]
        yield words.dictionary, text_offset + text_indices, word_ids
        text_offset += block.n_texts


def _tokenize_segments(
    segments: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return the dictionary-encoded words, plus each segment's start index and word count."""
    try:
        lowered = pc.utf8_lower(segments.cast(pa.string()))
    except pa.ArrowInvalid:
        lowered = pc.utf8_lower(
            [segment.decode(errors="replace") for segment in segments.to_pylist()]
        )
    non_alnum = np.flatnonzero(
        ~pc.utf8_is_alnum(lowered).to_numpy(zero_copy_only=False)
    )
    word_lists = [
        _WORD_PATTERN.findall(segment)
        for segment in lowered.take(non_alnum).to_pylist()
    ]
    starts = np.arange(len(segments))
    counts = np.ones(len(segments), np.int64)
    counts[non_alnum] = [len(words) for words in word_lists]
    starts[non_alnum] = len(segments) + lengths_to_offsets(counts[non_alnum])[:-1]
    extra_words = pa.array(
        [word for words in word_lists for word in words], pa.string()
    )
    return pa.concat_arrays([lowered, extra_words]).dictionary_encode(), starts, counts
