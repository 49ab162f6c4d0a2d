"""Identify the language of documents by kernel ridge regression on a string kernel.

The kernel is the blended spectrum presence kernel: the cosine similarity of two texts' sets of byte
n-grams, for n from 1 to 4 (Ionescu, Popescu and Cahill, "Can characters reveal your native
language?"). One one-vs-rest regression is fitted per language. The Nystrom method approximates the
kernel with a few hundred landmark texts, so fitting only solves a linear system of that size.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countercheck.llm.rows import with_struct_fields
from countercheck.scale.scratch import materialize, release

UNDETERMINED = "und"

_HASH_BITS = 16
_MATMUL_BATCH_SIZE = 32
_CHUNK_BYTES = 1 << 16
# For each n-gram length: the mask that extracts the n-gram from a four-byte window, and an odd
# multiplier for multiply-shift hashing (the top bits of the product are the feature index).
_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_HASH_MULTIPLIERS = np.array(
    [[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D], [0x27D4EB2F]], np.uint32
)
# Lowercase ASCII letters and replace all other ASCII characters with spaces.
_NORMALIZATION_TABLE = re.sub(rb"[^a-z\x80-\xff]", b" ", bytes(range(256)).lower())
_HAS_LETTER = r"text RLIKE r'\p{L}'"


class LanguageModel(NamedTuple):
    """Language labels and a `weights` matrix of hashed n-gram features by language.

    A regression's output is a weighted sum of kernel values against the landmarks. Each is a dot
    product, so the sum is precomputed as one vector and scoring takes a single matrix product.
    """

    languages: list[str]
    weights: np.ndarray


def iter_ngram_presence(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield boolean matrices marking the hashed n-grams of each space-padded text, one per row."""
    for offset in range(0, len(texts), _MATMUL_BATCH_SIZE):
        batch = (
            texts.slice(offset, _MATMUL_BATCH_SIZE).cast(pa.large_binary()).to_pylist()
        )
        presence = np.zeros((len(batch), 1 << _HASH_BITS), bool)
        for row, text in zip(presence, batch):
            padded = b" " + (text or b"").translate(_NORMALIZATION_TABLE) + b"    "
            windows = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
            for start in range(0, len(windows), _CHUNK_BYTES):
                ngrams = windows[start : start + _CHUNK_BYTES] & _NGRAM_MASKS
                row[(ngrams * _HASH_MULTIPLIERS >> 32 - _HASH_BITS).astype(np.intp)] = (
                    True
                )
        yield presence


def unit_vectors(presence: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return `columns` of the L2-normalized rows. The kernel is the dot product of full rows."""
    norms = np.sqrt([np.count_nonzero(row) for row in presence], dtype=np.float32)
    return presence.take(columns, axis=1) / norms[:, None]


def fit(
    docs: DataFrame,
    max_examples: int = 20_000,
    n_landmarks: int = 256,
    ridge: float = 0.1,
) -> LanguageModel:
    """Train on `text` and `lang` of at most `max_examples` documents, balanced across languages.

    Rows with a null `lang` or no letters are ignored, and duplicate texts count once.
    """
    examples = _balanced_sample(docs, max_examples)
    languages = sorted(row.lang for row in examples.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((1 << _HASH_BITS, 1), np.float32))
    packed = _select_landmarks(examples, n_landmarks)

    def accumulate_normal_equations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        columns, landmarks = _unpack_landmarks(packed)
        sums = np.zeros((len(packed), len(packed) + len(languages)))
        for batch in batches:
            blocks = iter_ngram_presence(batch["text"])
            kernels = np.vstack(
                [unit_vectors(block, columns) @ landmarks.T for block in blocks]
            )
            targets = np.array(batch["lang"].to_pylist())[:, None] == np.array(
                languages
            )
            sums += kernels.T.astype(np.float64) @ np.hstack([kernels, targets])
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = examples.mapInArrow(
        accumulate_normal_equations, "cell long, value double"
    )
    totals = (
        partial_sums.groupBy("cell")
        .sum("value")
        .toArrow()
        .sort_by("cell")[1]
        .to_numpy()
    )
    release(examples)
    gram, moments = np.hsplit(totals.reshape(len(packed), -1), [len(packed)])
    columns, landmarks = _unpack_landmarks(packed)
    penalty = ridge * (landmarks @ landmarks.T + 1e-2 * np.eye(len(packed)))
    weights = np.zeros((1 << _HASH_BITS, len(languages)), np.float32)
    weights[columns] = landmarks.T @ np.linalg.solve(gram + penalty, moments).astype(
        np.float32
    )
    # Quantize the weights so that their float32 sums are exact and scores don't depend on batching.
    scale = np.float32(2.0 ** (np.frexp(np.abs(weights).sum(axis=0).max())[1] - 23))
    return LanguageModel(languages, np.round(weights / scale) * scale)


def detect_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` from 0 to 1, in one pass with no shuffle.

    The score is the predicted language's share of the positive regression outputs. Ties go to the
    first language in code point order. Predictions use the full text and nothing else, so duplicate
    rows get the same result. A text that is null or has no letters is `und` with score 0, as is
    every text if the model had no training examples. Existing `lang_pred` and `score` columns are
    replaced.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        outputs = np.vstack(
            [block @ model.weights for block in iter_ngram_presence(texts)]
        )
        has_letter = np.array(texts.is_valid())
        clipped = np.maximum(outputs, 0, dtype=np.float64) * has_letter[:, None]
        scores = clipped.max(axis=1) / np.maximum(clipped.sum(axis=1), 1e-12)
        label_indices = np.where(
            has_letter, outputs.argmax(axis=1), len(model.languages)
        )
        labels = pa.array([*model.languages, UNDETERMINED]).take(label_indices)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    return with_struct_fields(docs, predict(F.expr(f"if({_HAS_LETTER}, text, NULL)")))


def _balanced_sample(docs: DataFrame, max_examples: int) -> DataFrame:
    """Return a materialized sample (lang, text, lot) of distinct training texts.

    Sampling uses only the text hash, `lot`, so only the sampled texts are shuffled.
    """
    labelled = docs.filter("lang IS NOT NULL").selectExpr(
        "lang", "text", "xxhash64(text) AS lot"
    )
    hashes = materialize(labelled.filter(_HAS_LETTER).select("lang", "lot").distinct())
    sampled = labelled.join(
        _select_sample_hashes(hashes, max_examples), ["lang", "lot"], "left_semi"
    )
    examples = materialize(sampled.distinct())
    release(hashes)
    return examples


def _select_sample_hashes(hashes: DataFrame, limit: int) -> DataFrame:
    """Select up to `limit` text hashes, with a broadcast hint.

    Each language contributes about the same number, or all of its hashes if it has fewer.
    """
    counts = (
        hashes.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(limit)
    )
    # Estimate a text's rank within its language: hash scaled to [0, 1] times the language's count.
    rank = F.expr("(lot / pow(2, 64) + 0.5) * count")
    ranked = (
        hashes.select("lang", "lot")
        .join(F.broadcast(counts), "lang")
        .orderBy(rank, "lang")
    )
    return F.broadcast(ranked.limit(limit))


def _select_landmarks(examples: DataFrame, limit: int) -> np.ndarray:
    """Return bit-packed presence vectors of up to `limit` examples, balanced across languages."""

    @F.arrow_udf("binary")
    def pack_presence(texts: pa.Array) -> pa.Array:
        rows = (
            row
            for block in iter_ngram_presence(texts)
            for row in np.packbits(block, axis=1)
        )
        return pa.array([row.tobytes() for row in rows], pa.binary())

    sampled = examples.join(
        _select_sample_hashes(examples, limit), ["lang", "lot"], "left_semi"
    )
    rows = sorted(sampled.select(pack_presence("text")).collect())
    return np.array([np.frombuffer(row, np.uint8) for (row,) in rows])


def _unpack_landmarks(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the columns used by any landmark, and the landmarks' unit vectors in those columns."""
    presence = np.unpackbits(packed, axis=1)
    columns = np.flatnonzero(presence.any(axis=0))
    return columns, unit_vectors(presence, columns)
