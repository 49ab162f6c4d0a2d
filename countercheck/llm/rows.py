"""Shared helpers for keying documents, sampling training examples and attaching results."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: bigint, end: bigint>>)"


def document_key() -> Column:
    """Return a join key that identifies a document even if its id is null or not unique.

    Rows with the same key are duplicates. The key is cast to the type it has once materialized, so
    that a join on it needs no cast and later steps can reuse the join's partitioning.
    """
    return F.struct(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)).alias("id"),
        F.xxhash64("text").alias("text_hash"),
    ).cast("struct<id: bigint, text_hash: bigint>")


def join_findings(
    docs: DataFrame, findings: DataFrame, defaults: Mapping[str, str]
) -> DataFrame:
    """Left-join each document, nested in the struct `row`, to `findings` on `key`.

    `defaults` maps each column of `findings` to a SQL default for unmatched documents. Nesting the
    document in a struct prevents column name collisions.
    """
    keyed = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    coalesced = (
        f"coalesce({name}, {default}) AS {name}" for name, default in defaults.items()
    )
    return keyed.join(findings, "key", "left").selectExpr("key", "row", *coalesced)


def flatten_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the fields of the struct `row`, then `extra_cols`, which replace same-named fields."""
    fields = df.schema["row"].dataType.names
    row_cols = (
        F.col("row")[name].alias(name)
        for name in fields
        if name.lower() not in extra_cols
    )
    return df.select(*row_cols, *extra_cols)


def with_struct_fields(docs: DataFrame, result: Column) -> DataFrame:
    """Append the fields of the struct `result` to `docs`, replacing columns of the same names."""
    nested = docs.select(F.struct("*").alias("row"), result.alias("result"))
    return flatten_row(
        nested.select("row", "result.*"), *nested.schema["result"].dataType.names
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (key, start, end) rows into a sorted `spans` array per key."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    group_start = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        spans.withColumn("opening", group_start)
        .select("key", F.max("opening").over(running_window).alias("start"), "end")
        .groupBy("key", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return (doc_id, text, label) for a deterministic sample of at most `limit` labelled ids.

    Null ids and labels other than 0 and 1 are ignored. Conflicting labels for an id resolve to 1.
    Only the sampled ids and labels are broadcast, so the join does not shuffle any text.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
