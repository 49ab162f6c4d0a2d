"""Fuzzy matching of names within sorted runs, local to each range partition."""

from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countercheck.scale import skew
from countercheck.scale.scratch import COMPACT_CODEC, materialize

# Arrow batches are split into runs of at most this many names, bounding the comparisons per name.
_RUN_NAMES = 10_000
# Chunk sizes: names sketched or compared at once, and potential matches emitted per output batch.
_STEP_NAMES, _STEP_SUSPECTS = 64, 1024
# (n-gram length, odd hash multiplier) for each sketch.
_SKETCH_PARAMS = (
    (1, 0x9E3779B97F4A7C15),
    (2, 0xBF58476D1CE4E5B9),
    (2, 0x94D049BB133111EB),
    (3, 0xD6E8FEB86659FD93),
)


def match_in_sorted_runs(
    names_df: DataFrame, max_edits: int, prefix_len_col: str, backwards: bool
) -> tuple[DataFrame, DataFrame]:
    """Sort names (kpi, lost), split them into runs of bounded size and match them within each run.

    Returns the names with `prefix_len_col` added, and the (baseline_kpi, candidate_kpi) pairs that
    share a run and are at most `max_edits` apart. `prefix_len_col` is an upper bound on the length
    of the prefix (or suffix, if `backwards`) that a name shares with any name in another run. The
    bound holds for any run boundaries, since the run's first or last name sorts between the two.

    Each sketch is a 64-bit signature in which every n-gram of the name flips one bit. An edit
    changes only a few n-grams, so edit distance is computed only for pairs whose sketches are
    within a small Hamming distance.
    """

    def compute_sketches(texts: list[str]) -> np.ndarray:
        padding = "\0" * max(ngram_len - 1 for ngram_len, _ in _SKETCH_PARAMS)
        code_points = np.frombuffer(
            padding.join(["", *texts]).encode("utf-32-le"), "<u4"
        )
        start_offsets = np.cumsum(
            [0, *(len(padding) + len(text) for text in texts[:-1])]
        )
        sketches = []
        for ngram_len, multiplier in _SKETCH_PARAMS:
            ngram_hashes = np.zeros(len(code_points), np.uint64)
            for offset in range(ngram_len):
                ngram_hashes = (
                    ngram_hashes + np.roll(code_points, -offset)
                ) * np.uint64(multiplier)
            sketches.append(
                np.bitwise_xor.reduceat(
                    np.uint64(1) << (ngram_hashes >> 58), start_offsets
                )
            )
        return np.stack(sketches)

    def find_similar_pairs(
        lost_sketches: np.ndarray, new_sketches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        max_distances = [2 * ngram_len * max_edits for ngram_len, _ in _SKETCH_PARAMS]
        is_similar = (
            np.bitwise_count(lost_sketches[0][:, None] ^ new_sketches[0])
            <= max_distances[0]
        )
        rows, columns = np.divmod(np.flatnonzero(is_similar), new_sketches.shape[1])
        for lost_sketch, new_sketch, max_distance in zip(
            lost_sketches[1:], new_sketches[1:], max_distances[1:]
        ):
            is_similar = (
                np.bitwise_count(lost_sketch[rows] ^ new_sketch[columns])
                <= max_distance
            )
            rows = rows[is_similar]
            columns = columns[is_similar]
        return rows, columns

    def iter_chunks(values, size: int) -> Iterator:
        return (values[start : start + size] for start in range(0, len(values), size))

    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (run for batch in batches for run in iter_chunks(batch, _RUN_NAMES)):
            encoded_names = run["kpi"].cast(pa.large_binary()).to_pylist()
            texts = [
                name.decode(errors="replace")[:: -1 if backwards else 1]
                for name in encoded_names
            ]
            boundaries = texts[0], texts[-1]
            prefix_lengths = [
                max(len(commonprefix([text, boundary])) for boundary in boundaries)
                for text in texts
            ]
            run = run.append_column(
                prefix_len_col, pa.array(prefix_lengths, pa.int32())
            )
            yield run.append_column(
                "candidate_kpi", pa.nulls(len(run), run["kpi"].type)
            )

            sketches = np.hstack(
                [compute_sketches(chunk) for chunk in iter_chunks(texts, _STEP_NAMES)]
            )
            is_lost = run["lost"].to_numpy(zero_copy_only=False)
            new_indices = np.flatnonzero(~is_lost)
            new_sketches = sketches.take(new_indices, axis=1)
            for lost_indices in iter_chunks(np.flatnonzero(is_lost), _STEP_NAMES):
                rows, columns = find_similar_pairs(
                    sketches.take(lost_indices, axis=1), new_sketches
                )
                for pairs in iter_chunks(
                    np.column_stack([lost_indices[rows], new_indices[columns]]),
                    _STEP_SUSPECTS,
                ):
                    candidate_kpis = run["kpi"].take(pairs[:, 1])
                    yield run.take(pairs[:, 0]).append_column(
                        "candidate_kpi", candidate_kpis
                    )

    sort_key = F.reverse("kpi") if backwards else F.col("kpi")
    results_df = materialize(
        names_df.repartitionByRange(
            skew.get_shuffle_partitions(names_df.sparkSession), sort_key
        )
        .withColumn("text", sort_key)
        .sortWithinPartitions("text")
        .drop("text")
        .mapInArrow(
            match_partition,
            f"{names_df.schema.toDDL()}, {prefix_len_col} int, candidate_kpi string",
        )
        .filter(
            f"candidate_kpi IS NULL OR levenshtein(kpi, candidate_kpi, {max_edits}) >= 0"
        ),
        compression=COMPACT_CODEC,
    )
    matches_df = results_df.filter("candidate_kpi IS NOT NULL")
    return (
        results_df.filter("candidate_kpi IS NULL").drop("candidate_kpi"),
        matches_df.selectExpr("kpi AS baseline_kpi", "candidate_kpi"),
    )
