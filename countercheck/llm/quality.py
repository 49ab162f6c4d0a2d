"""Score document quality with gradient-boosted trees over text statistics."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countercheck.llm.boosted_trees import TreeEnsemble, fit_boosted_trees
from countercheck.llm.rows import sample_labelled_docs
from countercheck.llm.text_statistics import feature_matrix


def fit(
    docs: DataFrame,
    labels: DataFrame,
    n_trees: int = 100,
    max_depth: int = 4,
    learning_rate: float = 0.2,
    max_examples: int = 100_000,
) -> TreeEnsemble:
    """Train on at most `max_examples` of the documents in `labels` (doc_id, quality).

    Features are computed on the executors, so no text is collected to the driver. Null labels are
    ignored and duplicate rows count once. With no training examples, every text scores 0.5.
    """

    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        rows = feature_matrix(texts)
        return pa.ListArray.from_arrays(
            np.arange(0, rows.size + 1, rows.shape[1]), rows.ravel()
        )

    examples = (
        sample_labelled_docs(docs, labels, "quality", max_examples)
        .select("doc_id", "label", extract_features("text").alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    if len(examples) == 0:
        return TreeEnsemble(
            np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)), base=0.0
        )
    features = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(len(examples), -1)
    )
    return fit_boosted_trees(
        features, examples["label"].to_numpy(), n_trees, max_depth, learning_rate
    )


def score(docs: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add `score`, the probability that the text is of good quality, in one pass with no shuffle.

    Scoring uses the full text and nothing else, so duplicate rows get the same score. A null text
    is treated as empty. An existing `score` column is replaced.
    """

    @F.arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(feature_matrix(texts)))

    return docs.withColumn("score", predict_proba("text"))
