"""Queries that apply each corpus operator to a directory of Parquet tables.

Each query takes (spark, data_dir). The tables are `documents` (doc_id, text, lang, source,
n_chars), `labels` (doc_id, quality, toxic), `embeddings` (vec_id, embedding) and `benchmark`
(item_id, text). The classifiers hold out one fold of the documents from training, so that their
accuracy can be measured from the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countercheck.llm import (
    jaccard_join,
    language,
    mixing,
    neighbours,
    quality,
    suffix_dedup,
    toxicity,
)
from countercheck.llm.decontamination import Decontaminator

# Mean weights of 1, 2 and 3: the mix starts nearly uniform and shifts to the higher-weight sources.
CURRICULUM = ([1.5, 1.0, 0.5], [2.0, 2.0, 2.0], [2.5, 3.0, 3.5])


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for rows whose `doc_id` hashes to `fold` out of `n_folds`."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, with the nearest labelled examples as evidence."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = toxicity.fit(docs, read(spark, data_dir, "labels").filter(~held_out))
    return toxicity.score(docs, model).select(
        *_prediction_columns(held_out, 0.5), "evidence"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicated 200-byte substrings."""
    return suffix_dedup.remove_duplicate_substrings(
        read(spark, data_dir, "documents"), window=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding, searching all embeddings."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 0.85 Jaccard similarity of four-word shingles."""
    return jaccard_join.find_near_duplicate_groups(
        read(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, using a decision threshold of 0.7."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = quality.fit(docs, read(spark, data_dir, "labels").filter(~held_out))
    return quality.score(docs, model).select(*_prediction_columns(held_out, 0.7))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and mix positions, ordered by first position."""
    docs = read(spark, data_dir, "documents")
    schedules = mixing.assign_schedules_round_robin(docs, CURRICULUM)
    positioned = mixing.assign_positions(docs, schedules, columns=["doc_id"])
    return positioned.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "aggregate(draws, 0L, (total, draw) -> total + draw.words) AS taken",
        "draws.position AS positions",
    ).orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of each document."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    predictions = language.detect_language(docs, language.fit(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark items, and which items match."""
    decontaminator = Decontaminator(read(spark, data_dir, "benchmark"))
    return decontaminator.report(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]
