"""Score document toxicity with a k-nearest-neighbours classifier over labelled examples.

Similarity is the exact cosine similarity of TF-IDF vectors. The vocabulary is restricted to terms
associated with the label: with a full vocabulary, a long text's neighbours would reflect its topic
rather than the few words that make it toxic. Votes are weighted by similarity and calibrated using
leave-one-out predictions on the examples.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countercheck.llm.arrays import lengths_to_offsets, sigmoid
from countercheck.llm.block_max import BlockMaxIndex, SparseVectors
from countercheck.llm.rows import sample_labelled_docs, with_struct_fields
from countercheck.llm.shingles import build_shingle_sets
from countercheck.llm.terms import iter_term_bags, term_counts
from countercheck.llm.texts import TextBlock
from countercheck.scale.scratch import materialize, release

# Each neighbour's vote has weight similarity ** _SHARPNESS; the prior has weight _PRIOR_WEIGHT.
_SHARPNESS, _PRIOR_WEIGHT = 3, 0.5
# A term is discriminative only if it multiplies the odds of toxicity by at least this factor.
_MIN_ODDS_RATIO = 20
_EVIDENCE_TYPE = "array<struct<doc_id: bigint, similarity: double, toxic: int>>"


@dataclass(frozen=True)
class Vocabulary:
    """The TF-IDF terms and their inverse document frequencies over the full corpus."""

    terms: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseVectors:
        """Return L2-normalized (1 + log tf) * idf vectors, empty for texts with no known terms."""
        text_indices, term_ids, counts = term_counts(texts, self.terms)
        weights = (1 + np.log(counts)) * self.idf[term_ids]
        norms = np.sqrt(np.bincount(text_indices, weights**2))
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return SparseVectors(term_ids, weights / norms[text_indices], offsets)


@dataclass(frozen=True)
class ToxicityModel:
    """A nearest-neighbour index of labelled examples, with its calibration parameters.

    `prior` is the smoothed fraction of toxic examples among those with no vocabulary terms.
    """

    vocabulary: Vocabulary
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    neighbours: int
    prior: float
    slope: float = 1.0
    intercept: float = 0.0

    def vote(self, indices: np.ndarray, similarities: np.ndarray) -> float:
        """Return the log odds of toxicity from a weighted vote of these examples and the prior."""
        weights = similarities**_SHARPNESS
        toxic_weight = (
            weights @ self.example_labels[indices] + _PRIOR_WEIGHT * self.prior
        )
        return np.log(toxic_weight / (weights.sum() + _PRIOR_WEIGHT - toxic_weight))

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's calibrated score, with its nearest examples as evidence."""
        vectors = self.vocabulary.vectors(texts)
        no_matches = np.zeros(0, np.int32), np.zeros(0)
        matches = [no_matches] * len(texts)
        logits = np.full(len(texts), self.vote(*no_matches))
        for text_index in np.flatnonzero(np.diff(vectors.bounds)):
            matches[text_index] = self.index.nearest(
                *vectors.row(text_index), self.neighbours
            )
            logits[text_index] = self.vote(*matches[text_index])

        indices, similarities = map(np.concatenate, zip(no_matches, *matches))
        fields = self.example_ids[indices], similarities, self.example_labels[indices]
        evidence = pa.ListArray.from_arrays(
            lengths_to_offsets([len(examples) for examples, _ in matches]),
            pa.StructArray.from_arrays(fields, ["doc_id", "similarity", "toxic"]),
        )
        scores = sigmoid(self.slope * logits + self.intercept)
        return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 50_000,
    max_terms: int = 4096,
    expected_false_positives: float = 2.0,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` of the documents in `labels` (doc_id, toxic).

    Near-duplicates with the same label usually collapse to one example. The vocabulary holds up to
    `max_terms` terms overrepresented in toxic examples, with the significance threshold set so that
    about `expected_false_positives` terms pass by chance. Null labels are ignored. With no
    examples, every text scores 1/3.
    """
    examples = materialize(
        _deduplicate_examples(sample_labelled_docs(docs, labels, "toxic", max_examples))
    )
    terms = _select_discriminative_terms(examples, max_terms, expected_false_positives)
    model = _index_examples(
        examples, Vocabulary(terms, _compute_idf(docs, terms)), neighbours
    )
    slope, intercept = _calibrate(model, examples)
    release(examples)
    return replace(model, slope=slope, intercept=intercept)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (the probability that the text is toxic) and `evidence` (its nearest examples).

    Scoring uses the full text and no other column, so duplicate rows get the same score. Null and
    empty texts have no evidence and score the same as texts with no vocabulary terms. Similarity
    ties are broken deterministically by example text. Existing `score` and `evidence` columns are
    overwritten.
    """

    @F.arrow_udf(f"score double, evidence {_EVIDENCE_TYPE}")
    def predict(texts: pa.Array) -> pa.Array:
        return model.judge(texts)

    return with_struct_fields(docs, predict("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below `threshold`, with their columns unchanged."""
    scored = score(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("score") < threshold).select("row.*")


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Keep one example per (label, MinHash) so near-duplicates do not bias term selection."""

    @F.arrow_udf("long")
    def min_hash(texts: pa.Array) -> pa.Array:
        min_hashes = []
        for block in TextBlock.of(texts).parts():
            shingles, sizes, _ = build_shingle_sets(block, width=3)
            min_hashes += [
                hashes[0] if len(hashes) else 0
                for hashes in np.split(shingles, sizes.cumsum()[:-1])
            ]
        return pa.array(min_hashes, pa.int64())

    dedup_window = Window.partitionBy("label", "min_hash").orderBy(
        F.xxhash64("text"), "doc_id"
    )
    hashed = sample.withColumn("min_hash", min_hash("text"))
    ranked = hashed.withColumn("copy", F.row_number().over(dedup_window))
    return ranked.filter("copy = 1").select(*sample.columns)


def _select_discriminative_terms(
    examples: DataFrame, max_terms: int, expected_false_positives: float
) -> pa.Array:
    """Select terms significantly more frequent in toxic than in clean examples, using a G-test."""

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_toxic = batch["label"].to_numpy() == 1
            for terms, text_indices, term_ids in iter_term_bags(batch["text"]):
                doc_freqs = np.bincount(term_ids, minlength=len(terms))
                toxic_doc_freqs = np.bincount(
                    term_ids[is_toxic[text_indices]], minlength=len(terms)
                )
                yield pa.record_batch(
                    {"term": terms, "users": doc_freqs, "toxic": toxic_doc_freqs}
                )

    total, n_toxic = examples.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    if n_toxic in (0, total):
        return pa.array([], pa.string())
    counts = materialize(
        examples.mapInArrow(count_doc_freqs, "term string, users long, toxic long")
        .groupBy("term")
        .agg(F.sum("users").alias("users"), F.sum("toxic").alias("toxic"))
        .filter("users >= 3")
    )
    doc_freq = F.col("users")
    toxic_freq = F.col("toxic")
    n_clean = total - n_toxic
    clean_freq = doc_freq - toxic_freq
    contingency_cells = (
        (toxic_freq, doc_freq * n_toxic / total),
        (clean_freq, doc_freq * n_clean / total),
        (n_toxic - toxic_freq, (total - doc_freq) * n_toxic / total),
        (n_clean - clean_freq, (total - doc_freq) * n_clean / total),
    )
    g_statistic = sum(
        F.when(observed > 0, 2 * observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in contingency_cells
    )
    critical_value = (
        NormalDist().inv_cdf(min(expected_false_positives / (counts.count() + 1), 0.5))
        ** 2
    )
    significant_terms = (
        counts.filter(toxic_freq * n_clean >= _MIN_ODDS_RATIO * clean_freq * n_toxic)
        .select("term", g_statistic.alias("g"))
        .filter(F.col("g") >= critical_value)
    )
    terms = sorted(
        row.term
        for row in significant_terms.orderBy(F.desc("g"), "term").take(max_terms)
    )
    release(counts)
    return pa.array(terms, pa.string())


def _compute_idf(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    """Compute smoothed IDF over all documents. Sentinel term ID -1 holds the document count."""

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            counts[0] += len(batch)
            counts[1:] += np.bincount(
                term_counts(batch["text"], terms)[1], minlength=len(terms)
            )
        yield pa.record_batch(
            {"term": np.arange(-1, len(terms)), "users": counts}
        ).filter(counts > 0)

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "term long, users long"
    )
    counts_by_term = dict(partial_counts.groupBy("term").sum("users").collect())
    doc_freqs = np.array(
        [counts_by_term.get(term_id, 0) for term_id in range(len(terms))]
    )
    return 1 + np.log((1 + counts_by_term.get(-1, 0)) / (1 + doc_freqs))


def _index_examples(
    examples: DataFrame, vocabulary: Vocabulary, neighbours: int
) -> ToxicityModel:
    """Index the examples, sorted by highest-weighted term to keep the block-max bounds tight."""

    @F.arrow_udf("array<struct<weight: double, term: bigint>>")
    def vectorize(texts: pa.Array) -> pa.Array:
        term_ids, weights, offsets = vocabulary.vectors(texts)
        entries = pa.StructArray.from_arrays([weights, term_ids], ["weight", "term"])
        return pa.ListArray.from_arrays(offsets, entries)

    table = (
        examples.withColumn("vector", vectorize("text"))
        .selectExpr(
            "doc_id",
            "label",
            "vector",
            "array_max(vector).term AS top",
            "xxhash64(text) AS hash",
        )
        .toArrow()
        .sort_by([("top", "ascending"), ("hash", "ascending")])
    )
    empty_vector_labels = table.filter(table["top"].is_null())["label"].to_numpy()
    table = table.filter(table["top"].is_valid())
    weights, term_ids = (
        field.to_numpy() for field in pc.list_flatten(table["vector"]).flatten()
    )
    offsets = lengths_to_offsets(pc.list_value_length(table["vector"]).to_numpy())
    return ToxicityModel(
        vocabulary,
        BlockMaxIndex(SparseVectors(term_ids, weights, offsets), len(vocabulary.terms)),
        table["doc_id"].to_numpy().astype(np.int64),
        table["label"].to_numpy(),
        neighbours,
        prior=(empty_vector_labels.sum() + 1) / (len(empty_vector_labels) + 3),
    )


def _calibrate(model: ToxicityModel, examples: DataFrame) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept on the examples' leave-one-out logits."""

    @F.arrow_udf("double")
    def leave_one_out_logit(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
        vectors = model.vocabulary.vectors(texts)
        logits = []
        for text_index, doc_id in enumerate(doc_ids.to_pylist()):
            indices, similarities = model.index.nearest(
                *vectors.row(text_index), model.neighbours + 1
            )
            others = np.flatnonzero(model.example_ids[indices] != doc_id)[
                : model.neighbours
            ]
            logits.append(model.vote(indices[others], similarities[others]))
        return pa.array(logits, pa.float64())

    predictions = examples.select(
        leave_one_out_logit("doc_id", "text").alias("vote"), "label"
    ).toArrow()
    logits, labels = (
        column.to_numpy() for column in predictions.sort_by("vote").columns
    )
    n_toxic = labels.sum()
    targets = np.where(
        labels, (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )
    return _fit_logistic(logits, targets)


def _fit_logistic(logits: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Fit slope and intercept by damped Newton steps, L2-regularized towards the identity map."""
    design = np.column_stack([logits, np.ones(len(logits))])
    identity_params = params = np.array([1.0, 0.0])
    for _ in range(100):
        scores = sigmoid(design @ params)
        gradient = design.T @ (scores - targets) + params - identity_params
        hessian = design.T * (scores * (1 - scores)) @ design + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        params = params - step / (1 + np.abs(design @ step).max(initial=0))
    return tuple(params)
