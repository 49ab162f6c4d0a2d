"""Remove long duplicate substrings using a distributed sparse suffix array.

Each task sorts the anchored suffixes of its texts (see `suffix_anchors`) and partitions them into
front-coded runs using shared splitters. Spark shuffles the runs, and a loser tree merges each
bucket while computing longest common prefix (LCP) lengths (see `sorted_runs`). Duplicates are
identified from the LCPs and the bytes preceding each suffix. Matching is exact: it compares bytes,
never hashes.
"""

import math
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countercheck.llm.arrays import lengths_to_offsets, splitmix64
from countercheck.llm.rows import (
    EMPTY_SPANS_SQL,
    document_key,
    merge_spans,
    join_findings,
)
from countercheck.llm.sorted_runs import (
    front_code,
    front_decode,
    string_lengths,
    merge_runs,
    common_prefix_lengths,
)
from countercheck.llm.suffix_anchors import Anchoring
from countercheck.llm.texts import TextBlock
from countercheck.scale import skew
from countercheck.scale.scratch import clean_up_shuffle_files, materialize

_SAMPLES_PER_RANGE = 64
_MAX_RANGES = 4096
_RUN_HEADER_FORMAT = "<qq"

# Each shuffled row holds either an encoded run or a span already known to be a duplicate.
_SPAN_COLUMNS = ("id", "text_hash", "start", "end")
_SHUFFLE_SCHEMA = (
    "target long, run binary, id long, text_hash long, start long, end long"
)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 200, bucket_bytes: int = 8 << 20, fan_out: int = 4096
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that occurs more than once.

    Returns one row per input row: doc_id, `n_bytes`, the maximal removed `spans` (start, end) as
    offsets into the UTF-8 text, and the remaining bytes as `kept`. Span boundaries may split a
    multi-byte character. All occurrences are removed, including overlapping ones and those within
    a single document. Matches never cross document boundaries.

    Each task holds the suffixes of about `bucket_bytes` of text at a time, regardless of document
    length. With more than `fan_out` buckets, runs are merged in multiple levels to keep them long.

    Null text is treated as empty. Duplicate rows count as matches of each other. IDs may be null or
    non-unique, other columns are ignored, and empty input produces an empty result.
    """
    if not 2 <= window < 1 << 15 or fan_out < 2:
        raise ValueError("window must be 2 to 32767 bytes, and fan_out at least 2")
    spans = materialize(
        merge_spans(_find_duplicate_spans(docs, window, bucket_bytes, fan_out))
    )
    clean_up_shuffle_files(docs.sparkSession)
    docs_with_spans = join_findings(
        docs.select("doc_id", "text"), spans, {"spans": EMPTY_SPANS_SQL}
    ).selectExpr(
        "row.doc_id", "CAST(coalesce(row.text, '') AS binary) AS bytes", "spans"
    )
    kept_segments_sql = """zip_with(
        concat(array(0L), spans.end), concat(spans.start, array(length(bytes))),
        (start, end) -> CAST(substring(bytes, int(start) + 1, int(end - start)) AS string))"""
    return docs_with_spans.selectExpr(
        "doc_id",
        "bigint(length(bytes)) AS n_bytes",
        "spans",
        f"CAST(array_join({kept_segments_sql}, '') AS binary) AS kept",
    )


def _find_duplicate_spans(
    docs: DataFrame, window: int, bucket_bytes: int, fan_out: int
) -> DataFrame:
    """Return (key, start, end) rows whose union covers exactly the duplicate windows."""
    texts = (
        docs.select(
            document_key().alias("key"), F.col("text").cast("binary").alias("bytes")
        )
        .filter(F.length("bytes") >= window)
        .select("key.*", "bytes")
    )
    anchoring = _fit_anchoring(texts, window, bucket_bytes)
    strides = [1]
    while strides[0] * fan_out < anchoring.n_buckets:
        strides.insert(0, strides[0] * fan_out)

    def sort_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _sort_batch(batch, anchoring, bucket_bytes, strides[0])

    shuffled = texts.mapInArrow(sort_partition, _SHUFFLE_SCHEMA)
    for next_stride in [*strides[1:], None]:
        merge = _make_merge_step(anchoring, next_stride)
        shuffled = shuffled.groupBy("target").applyInArrow(merge, _SHUFFLE_SCHEMA)
    return shuffled.selectExpr("struct(id, text_hash) AS key", "start", "end")


def _fit_anchoring(texts: DataFrame, window: int, bucket_bytes: int) -> Anchoring:
    """Choose the bucket count and fit splitters on at most 2 * 64 * 4096 evenly sampled windows."""
    with_counts = texts.withColumn(
        "windows", F.length("bytes").cast("bigint") - window + 1
    )
    n_windows, total_bytes = with_counts.agg(
        F.sum("windows"), F.sum(F.length("bytes"))
    ).first()
    if not n_windows:
        return Anchoring(window)
    n_buckets = max(
        math.ceil(total_bytes / bucket_bytes),
        skew.get_shuffle_partitions(texts.sparkSession),
    )
    slots = math.ceil(n_buckets / _MAX_RANGES)
    ranges = math.ceil(n_buckets / slots)
    sample_size = ranges * _SAMPLES_PER_RANGE
    step = math.ceil(n_windows / sample_size)
    sample = (
        with_counts.withColumn(
            "phase", F.pmod(F.xxhash64("id", "text_hash"), F.lit(step))
        )
        .filter("phase < windows")
        .selectExpr(
            "id",
            f"""posexplode(transform(sequence(phase, windows - 1, {step}L),
                start -> substring(bytes, int(start) + 1, {window}))) AS (number, window)""",
        )
        .orderBy(F.xxhash64("id", "number"))
        .limit(2 * sample_size)
    )
    return Anchoring.fit(
        [bytes(row.window) for row in sample.collect()], window, ranges, slots
    )


class _Suffixes(NamedTuple):
    """Anchored suffixes, each truncated at the end of its last window.

    `lefts` holds each suffix's left context: the bytes from its first window's start to its anchor.
    `places` holds one (bucket, id, text_hash, offset in the text) row per suffix.
    """

    suffixes: list[bytes]
    lefts: list[bytes]
    places: np.ndarray

    def take(self, indices: list[int]) -> "_Suffixes":
        return _Suffixes(
            [self.suffixes[index] for index in indices],
            [self.lefts[index] for index in indices],
            self.places[indices],
        )

    def encode(self) -> bytes:
        """Serialize the suffixes, which must be sorted, as a front-coded, compressed run."""
        lcps = common_prefix_lengths(self.suffixes)
        lengths = np.array(
            [lcps, string_lengths(self.suffixes), string_lengths(self.lefts)], "<i2"
        )
        metadata = self.places.T.astype("<i8").tobytes() + lengths.tobytes()
        payload = metadata + b"".join(self.lefts) + front_code(self.suffixes, lcps)
        header = struct.pack(_RUN_HEADER_FORMAT, len(lcps), len(payload))
        return header + pa.compress(payload, "zstd", asbytes=True)

    @classmethod
    def decode(cls, run: bytes) -> tuple["_Suffixes", np.ndarray]:
        """Deserialize a run into its suffixes and their LCP array."""
        count, size = struct.unpack_from(_RUN_HEADER_FORMAT, run)
        payload = pa.decompress(
            run[struct.calcsize(_RUN_HEADER_FORMAT) :], size, "zstd", asbytes=True
        )
        locations = np.frombuffer(payload, "<i8", 4 * count).reshape(4, count)
        length_fields = np.frombuffer(
            payload, "<i2", 3 * count, locations.nbytes
        ).reshape(3, count)
        lcps, lengths, left_lengths = length_fields.astype(np.int64)
        offsets = (
            locations.nbytes + length_fields.nbytes + lengths_to_offsets(left_lengths)
        ).tolist()
        left_contexts = [payload[start:end] for start, end in pairwise(offsets)]
        return (
            cls(
                front_decode(payload[offsets[-1] :], lcps, lengths),
                left_contexts,
                locations.T.copy(),
            ),
            lcps,
        )


def _sort_batch(
    batch: pa.RecordBatch, anchoring: Anchoring, run_bytes: int, stride: int
) -> Iterator[pa.RecordBatch]:
    """Sort the batch's suffixes into runs.

    Identical window groups are emitted as duplicate spans map-side, and only one copy is sorted.
    """
    block = TextBlock.of(batch["bytes"])
    text = block.data.tobytes()
    window = anchoring.window
    keys = np.column_stack([batch["id"].to_numpy(), batch["text_hash"].to_numpy()])

    def to_doc_offsets(positions: np.ndarray) -> np.ndarray:
        text_indices = np.searchsorted(block.bounds, positions[:, 0], "right") - 1
        return np.column_stack(
            [keys[text_indices], positions - block.bounds[text_indices, None]]
        )

    for begin in range(0, len(text), run_bytes):
        end = min(begin + run_bytes, len(text))
        is_duplicate = np.zeros(end - begin + 1, bool)
        first_seen: dict[bytes, int] = {}
        suffixes = []
        left_contexts = []
        buckets = []
        anchors = []
        for group in anchoring.stretches(block, begin, end):
            start = group[0] - begin
            count = group[1] - group[0] + 1
            first_start = first_seen.setdefault(
                text[group[0] : group[1] + window], start
            )
            if first_start != start:
                is_duplicate[first_start : first_start + count] = is_duplicate[
                    start : start + count
                ] = True
                continue
            for core, (first, last, anchor) in anchoring.place(text, group):
                if core is None:
                    is_duplicate[first - begin] = True
                    continue
                suffixes.append(text[anchor : last + window])
                left_contexts.append(text[first:anchor])
                buckets.append(anchoring.bucket(core))
                anchors.append(anchor)

        duplicate_ranges = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2) + begin
        )
        yield _spans_to_batch(
            to_doc_offsets(duplicate_ranges + [0, window - 1]), anchoring
        )
        if suffixes:
            locations = np.column_stack(
                [buckets, to_doc_offsets(np.array(anchors)[:, None])]
            )
            order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
            yield _run_to_batch(
                _Suffixes(suffixes, left_contexts, locations).take(order), stride
            )


def _make_merge_step(anchoring: Anchoring, next_stride: int | None):
    """Build the `applyInArrow` function for one merge level.

    It merges a group's runs, then repartitions them more finely or, at the last level, finds
    duplicates.
    """

    def merge(table: pa.Table) -> pa.Table:
        span_rows = table.filter(table["run"].is_null())
        spans = np.column_stack([span_rows[name].to_numpy() for name in _SPAN_COLUMNS])
        batches = [_spans_to_batch(spans, anchoring)]
        if len(span_rows) < len(table):
            runs, lcps = zip(
                *(_Suffixes.decode(run.as_py()) for run in table["run"].drop_null())
            )
            combined = _Suffixes(
                [suffix for run in runs for suffix in run.suffixes],
                [context for run in runs for context in run.lefts],
                np.concatenate([run.places for run in runs]),
            )
            order, lcps = merge_runs(
                combined.suffixes, np.concatenate(lcps), string_lengths(lcps)
            )
            if next_stride:
                batches.append(
                    _run_to_batch(combined.take(order.tolist()), next_stride)
                )
            else:
                batches.append(
                    _spans_to_batch(
                        _find_duplicate_windows(combined, order, lcps, anchoring),
                        anchoring,
                    )
                )
        return pa.Table.from_batches(batches)

    return merge


def _find_duplicate_windows(
    bucket: _Suffixes, order: np.ndarray, lcps: np.ndarray, anchoring: Anchoring
) -> np.ndarray:
    """Return (id, text_hash, start, end) rows for the duplicate windows in a merged bucket.

    The windows starting `offset` bytes before two anchors are equal if the left contexts match for
    `offset` bytes and the suffixes match for the rest of the window. Each condition defines
    contiguous intervals in a sort order, which avoids comparing suffixes pairwise.
    """
    same_core = lcps > anchoring.window - anchoring.reach
    has_core_match = same_core | np.append(same_core[1:], False)
    order, right_lcps = order[has_core_match], lcps[has_core_match]
    reversed_contexts = [bucket.lefts[index][::-1] for index in order.tolist()]
    left_order = sorted(
        range(len(reversed_contexts)), key=reversed_contexts.__getitem__
    )
    left_lcps = common_prefix_lengths(
        [reversed_contexts[index] for index in left_order]
    )
    left_rank = np.argsort(left_order)
    max_right_lcps = np.maximum(right_lcps, np.roll(right_lcps, -1))
    max_left_lcps = np.maximum(left_lcps, np.roll(left_lcps, -1))[left_rank]

    min_offsets = np.full(len(order), anchoring.reach)
    max_offsets = np.full(len(order), -1)
    for offset in range(anchoring.reach):
        right_length = anchoring.window - offset
        candidates = np.flatnonzero(
            (max_right_lcps >= right_length) & (max_left_lcps >= offset)
        )
        right_class = np.cumsum(right_lcps < right_length)[candidates]
        left_class = np.cumsum(left_lcps < offset)[left_rank[candidates]]
        _, window_ids, counts = np.unique(
            right_class << 32 | left_class, return_inverse=True, return_counts=True
        )
        duplicates = candidates[counts[window_ids] > 1]
        min_offsets[duplicates] = np.minimum(min_offsets[duplicates], offset)
        max_offsets[duplicates] = offset

    locations = bucket.places[order]
    anchors = locations[:, 3]
    spans = np.column_stack(
        [
            locations[:, 1:3],
            anchors - max_offsets,
            anchors - min_offsets + anchoring.window,
        ]
    )
    return spans[max_offsets >= 0]


def _run_to_batch(run: _Suffixes, stride: int) -> pa.RecordBatch:
    """Split a sorted run into one row per group of `stride` buckets.

    The shuffle key is salted, so each row goes to one of its group's `stride` tasks.
    """
    group_indices = defaultdict(list)
    for index, group in enumerate((run.places[:, 0] // stride).tolist()):
        group_indices[group].append(index)
    salt = int(splitmix64(run.places.view(np.uint64)).sum()) % stride
    return pa.record_batch(
        {
            "target": pa.array(
                [group * stride + salt for group in group_indices], pa.int64()
            ),
            "run": pa.array(
                [run.take(indices).encode() for indices in group_indices.values()],
                pa.binary(),
            ),
            **dict.fromkeys(_SPAN_COLUMNS, pa.nulls(len(group_indices), pa.int64())),
        }
    )


def _spans_to_batch(spans: np.ndarray, anchoring: Anchoring) -> pa.RecordBatch:
    """Convert duplicate spans to pass-through shuffle rows, hashed evenly across tasks."""
    shuffle_keys = splitmix64(spans.sum(axis=1).view(np.uint64)) % anchoring.n_buckets
    return pa.record_batch(
        {
            "target": shuffle_keys.view(np.int64),
            "run": pa.nulls(len(spans), pa.binary()),
            **dict(zip(_SPAN_COLUMNS, np.ascontiguousarray(spans.T))),
        }
    )
