"""Build a training order from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `labels` and
`benchmark` tables, and processes the full output of the previous stage. All stages but the last
preserve their input columns, whatever their names. Every stage handles nulls in any column and
empty input.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countercheck.llm import jaccard_join, mixing, secret_scan, toxicity
from countercheck.llm.decontamination import Decontaminator
from countercheck.llm.queries import CURRICULUM, in_fold, read
from countercheck.scale.scratch import materialize, release
from countercheck.session import get_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity probability above 0.5. Holds out 20% of labels for auditing."""
    model = toxicity.fit(docs, read(spark, sf_dir, "labels").filter(~in_fold(0, 5)))
    return toxicity.drop_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping each group's lowest ID and all rows with no words."""
    return jaccard_join.drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return Decontaminator(read(spark, sf_dir, "benchmark")).remove_documents(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping documents. Recomputes `n_chars` if the text changes."""
    nested_df = docs.select(F.struct("*").alias("before"), "text")
    redacted_df = secret_scan.redact(nested_df, secret_scan.fit_cutoffs(docs))
    n_chars = F.expr("if(text <=> before.text, before.n_chars, length(text))")
    updated_row = (
        F.col("before").withField("n_chars", n_chars).withField("text", F.col("text"))
    )
    return redacted_df.select(updated_row.alias("after")).select("after.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training order, one row per document occurrence. Excludes rows with no words."""
    schedules = mixing.assign_schedules_round_robin(docs, CURRICULUM)
    return mixing.build_training_order(mixing.assign_positions(docs, schedules))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each as Parquet in the shared directory."""
    return _apply_stages(spark, STAGES, sf_dir)


def _apply_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Callable]], sf_dir: str
) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for _, stage in stages:
        input_df = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(input_df)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Build the training order from the input tables and write Parquet files named in that order."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the training order")
    options = parser.parse_args(arguments)
    spark = get_session()
    *cleaning_stages, (_, mixing_stage) = STAGES
    cleaned_df = _apply_stages(spark, cleaning_stages, options.tables)
    mixing_stage(spark, cleaned_df, options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
