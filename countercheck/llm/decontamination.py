"""Find benchmark passages in training documents, and remove the passages or the documents.

Uses only built-in DataFrame and SQL functions. Text is tokenized by lowercasing A-Z and taking runs
of digits, a-z and non-ASCII characters as words.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countercheck.llm.rows import (
    EMPTY_SPANS_SQL,
    document_key,
    merge_spans,
    join_findings,
)
from countercheck.scale import skew
from countercheck.scale.scratch import materialize

# Non-alphanumeric ASCII characters. They are listed individually rather than as ranges so that the
# character class compiles to a single table lookup.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"
_WORDS = f"regexp_extract_all(translate(text, '{_ALPHABET.upper()}', '{_ALPHABET}'), r'{_WORD}', 0)"
_HIT_WORDS = "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"

_SEGMENT_WORDS = 1024
_OPENING_WORDS = 3
# Per-row overhead of a window in a broadcast table, excluding its text.
_ROW_BYTES = 64


class Decontaminator:
    """Scans documents for n-gram overlap with a `benchmark` (item_id, text).

    A window is an n-gram of `width` consecutive words of an item, or the whole item if it is
    shorter. A document's word is a hit if it lies within an occurrence of a window, and the
    document is contaminated if at least 1 / `one_in` of its words are hits. The windows are
    broadcast in partitions with an estimated size of at most about `broadcast_bytes`, with one pass
    over the documents per partition.

    In both tables, a null text has no words. An item with a null id is matched but not listed.
    Duplicate items count once, and duplicate documents get the same result. Document ids may be
    null or non-unique, other columns may have any name, and either table may be empty.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        width: int = 13,
        one_in: int = 20,
        broadcast_bytes: int = 128 << 20,
    ):
        self.width, self.one_in = width, one_in
        windows_sql = f"""transform(sequence(1, greatest(size(words) - {width} + 1, 1)),
            start -> slice(words, start, {width}))"""
        self.item_windows = materialize(
            benchmark.selectExpr("item_id", f"{_WORDS} AS words")
            .filter("size(words) > 0")
            .selectExpr("item_id", f"explode({windows_sql}) AS words")
            .selectExpr("item_id", "words", "array_join(words, ' ') AS window")
        )
        min_words, total_bytes = self.item_windows.agg(
            F.min(F.size("words")), F.sum(F.octet_length("window") + _ROW_BYTES)
        ).first()
        self.opening = min(min_words or width, _OPENING_WORDS)
        self.n_parts = math.ceil((total_bytes or 1) / broadcast_bytes)

    def report(self, docs: DataFrame) -> DataFrame:
        """Return one row per document: doc_id, n_words, n_hit, item_ids, spans and contaminated.

        `spans` are the maximal runs of hit words, as zero-based, end-exclusive word offsets.
        """
        hits = self._hits(docs)
        items_by_window = self.item_windows.groupBy("window").agg(
            F.collect_set("item_id").alias("items")
        )
        distinct_hits = hits.select("key", "window").distinct()
        items_by_doc = (
            skew.salted_lookup_join(
                distinct_hits, items_by_window, skew.measure(hits, ["window"])
            )
            .selectExpr("key", "explode_outer(items) AS item_id")
            .groupBy("key")
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        )
        word_counts = docs.select(
            document_key().alias("key"),
            "doc_id",
            F.expr(_count_words("text")).alias("n_words"),
        )
        return (
            word_counts.join(merge_spans(hits).join(items_by_doc, "key"), "key", "left")
            .withColumn("spans", F.expr(f"coalesce(spans, {EMPTY_SPANS_SQL})"))
            .withColumn("n_hit", F.expr(_HIT_WORDS))
            .selectExpr(
                "doc_id",
                "n_words",
                "n_hit",
                "coalesce(item_ids, array()) AS item_ids",
                "spans",
                f"{self._contaminated('n_hit', 'n_words')} AS contaminated",
            )
        )

    def remove_documents(self, docs: DataFrame) -> DataFrame:
        """Filter out contaminated documents and return the rest unchanged."""
        is_contaminated = self._contaminated(_HIT_WORDS, _count_words("row.text"))
        return self._with_spans(docs).filter(f"NOT {is_contaminated}").select("row.*")

    def remove_spans(self, docs: DataFrame) -> DataFrame:
        """Return all documents, with hit words and their trailing separators cut from `text`."""
        leading_sql = f"regexp_extract(row.text, r'^[{_SEPARATORS}]*', 0)"
        words_sql = f"regexp_extract_all(row.text, r'{_WORD}[{_SEPARATORS}]*', 0)"
        is_hit = "exists(spans, span -> span.start <= place AND place < span.end)"
        clean_text_sql = f"{leading_sql} || array_join(filter({words_sql}, (word, place) -> NOT {is_hit}), '')"
        clean_row = F.col("row").withField(
            "text", F.expr(f"if(size(spans) = 0, row.text, {clean_text_sql})")
        )
        return self._with_spans(docs).select(clean_row.alias("row")).select("row.*")

    def _contaminated(self, n_hit: str, n_words: str) -> str:
        return f"if({n_hit} > 0, {self.one_in} * {n_hit} >= {n_words}, false)"

    def _with_spans(self, docs: DataFrame) -> DataFrame:
        # Materialize so that Spark knows how small the spans are and can avoid shuffling the texts.
        spans = materialize(merge_spans(self._hits(docs)))
        return join_findings(docs, spans, {"spans": EMPTY_SPANS_SQL})

    def _hits(self, docs: DataFrame) -> DataFrame:
        """Return materialized (key, start, end, window) rows, one per occurrence of a window."""
        partition = F.pmod(F.xxhash64("window"), F.lit(self.n_parts))
        scans = [
            materialize(
                self._scan(docs, self.item_windows.filter(partition == partition_id))
            )
            for partition_id in range(self.n_parts)
        ]
        return reduce(DataFrame.union, scans)

    def _scan(self, docs: DataFrame, windows: DataFrame) -> DataFrame:
        """Find `windows`, which must be small enough to broadcast, in one pass without a shuffle.

        At each position, a prefix hash of the next few words gives the window lengths that could
        start there, usually none. Those candidates are hashed in full, and hash matches are
        verified by exact comparison. Texts are first split into overlapping segments, so that row
        size does not grow with document length.
        """
        first_words_sql = ", ".join(
            f"get(words, place + {n})" for n in range(self.opening)
        )
        prefix_hash_sql = f"xxhash64({first_words_sql}) AS opening"
        benchmark_windows = windows.withColumn("place", F.lit(0))
        prefix_hashes = benchmark_windows.selectExpr(
            prefix_hash_sql, "size(words) AS length"
        ).distinct()
        window_hashes = benchmark_windows.selectExpr(
            "xxhash64(window) AS hash", "window"
        ).distinct()

        segment_length = _SEGMENT_WORDS + self.width - 1
        segments_sql = f"""transform(sequence(0, greatest(size(words) - 1, 0), {_SEGMENT_WORDS}),
            base -> struct(bigint(base), slice(words, base + 1, {segment_length})))"""
        positions_sql = (
            f"sequence(0, least(greatest(size(words), 1), {_SEGMENT_WORDS}) - 1)"
        )
        return (
            docs.select(document_key().alias("key"), F.expr(_WORDS).alias("words"))
            .selectExpr("key", f"inline({segments_sql}) AS (base, words)")
            .selectExpr("*", f"explode({positions_sql}) AS place")
            .selectExpr("*", prefix_hash_sql)
            .join(F.broadcast(prefix_hashes), "opening")
            .filter("place + length <= size(words)")
            .selectExpr(
                "key",
                "base + place AS start",
                "base + place + length AS end",
                "array_join(slice(words, place + 1, length), ' ') AS found",
            )
            .withColumn("hash", F.xxhash64("found"))
            .join(F.broadcast(window_hashes), "hash")
            .filter("found = window")
            .select("key", "start", "end", "window")
        )


def _count_words(text_col: str) -> str:
    return f"bigint(coalesce(regexp_count({text_col}, r'{_WORD}'), 0))"
