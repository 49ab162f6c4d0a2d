"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated into one set.
2. Shingle frequencies are counted over all sets. A set with too many unique shingles to reach the
   threshold is pruned. The others keep their shared shingles, sorted rarest first.
3. Each set gets a partition key, its `home`, which near-duplicates tend to share. It is also
   replicated, as a guest, to each higher-keyed partition in which a home set shares one of its
   prefix shingles. The `host` column is the partition that a row is assigned to. Every similar
   pair is therefore counted exactly once.
4. In hot partitions, links among the sets close to a pivot are inferred (see `cliques`).
5. The remaining work is split into cells of bounded size, each joined in one task (see
   `set_relations`). A cell returns link counts and a spanning forest rather than pairs.

Shingles and sets are compared by 64-bit hashes. Nothing else is approximate.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countercheck.llm.arrays import lengths_to_offsets, run_offsets
from countercheck.llm.cliques import resolve_cliques, decode_shingles
from countercheck.llm.rows import document_key, join_findings
from countercheck.llm.set_relations import JoinCell, min_overlap
from countercheck.llm.shingles import ShingleSets, build_shingle_sets
from countercheck.llm.texts import TextBlock
from countercheck.scale import graphs, skew
from countercheck.scale.scratch import clean_up_shuffle_files, materialize, release

_SHINGLES_PER_BUCKET = 1_500_000
_BLOCKS_PER_DEAL = 16
# Fixed per-set overhead added to its shingle count. This bounds the number of sets in a cell.
_SET_WEIGHT = 256
# A shingle seen 64 times in a 1-in-256 sample occurs in about 16,000 documents.
_SAMPLED_ONE_IN, _COMMON_IN_SAMPLE = 256, 64
_MAX_COMMON = 1_000_000
# Hot hosts and groups are salted from this row count on, since a single row can be expensive.
_MIN_SLICE_ROWS = 100
_LONGEST_RUN = 255


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, lot_weight: int = 400_000
) -> DataFrame:
    """Group documents into connected components, linking pairs with similarity >= `threshold`.

    Returns one row per input row: doc_id, `n_shingles`, `component_id` (the group's smallest id)
    and `n_links` (the number of other rows it is linked to). `width` is the number of words in a
    shingle. A task joins at most two chunks of about `lot_weight` shingles each.

    A text that is null or has no words has no shingles or links, and forms its own group. Duplicate
    rows link to each other. `component_id` is null only if every id in the group is null. Other
    columns are ignored, and an empty input gives an empty result.
    """
    return _assign_groups(docs, width, threshold, lot_weight).drop("key", "keeper")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all its columns.

    Groups are those of `find_near_duplicate_groups`. Exact duplicates are reduced to one row. Rows
    without words have no links, so they are all kept.
    """
    linked_docs = _assign_groups(docs, width, threshold).filter("n_links > 0")
    keep_flags = linked_docs.selectExpr("key", "key = keeper AS chosen").distinct()
    retained = join_findings(docs, keep_flags, {"chosen": "NULL"}).filter(
        "chosen IS NOT FALSE"
    )
    dedup_window = Window.partitionBy("key").orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    ranked = retained.withColumn("copy", F.row_number().over(dedup_window))
    return ranked.filter("chosen IS NULL OR copy = 1").select("row.*")


def _assign_groups(
    docs: DataFrame, width: int, threshold: float, lot_weight: int = 400_000
) -> DataFrame:
    """Compute the groups, with each document's `key` and its group's minimum key as `keeper`."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    share = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select("doc_id", document_key().alias("key"), "text")
    doc_summaries = materialize(_summarize_sets(texts, width))
    nonempty_docs = doc_summaries.filter("size > 0")
    sets = nonempty_docs.groupBy("digest").agg(
        F.min("size").alias("size"),
        F.count("*").alias("copies"),
        F.min("key").alias("first"),
    )

    candidates = materialize(
        _build_candidates(texts.select("key", "text"), sets, width, share)
    )
    assignments = materialize(_assign_hosts(candidates, share))
    clean_up_shuffle_files(docs.sparkSession)
    links = _find_links(candidates, assignments, lot_weight, share)
    edges = links.filter("digest <> root").selectExpr(
        "digest AS source", "root AS target"
    )
    components = graphs.connected_components(
        graphs.Edges(edges, links.count()), _MIN_SLICE_ROWS
    )
    link_counts = links.groupBy("digest").agg(F.sum("links").alias("links"))
    set_components = materialize(
        sets.join(link_counts, "digest", "left")
        .join(components.toDF("digest", "component"), "digest", "left")
        .selectExpr(
            "digest",
            "first",
            "coalesce(component, digest) AS component",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    release(candidates, assignments, links)

    canonical_keys = set_components.groupBy("component").agg(
        F.min("first").alias("keeper")
    )
    labeled_sets = _skew_aware_lookup(set_components, canonical_keys, "component")
    grouped_docs = _skew_aware_lookup(nonempty_docs, labeled_sets, "digest")
    empty_docs = doc_summaries.filter("size = 0").withColumns(
        {"keeper": F.col("key"), "n_links": F.lit(0)}
    )
    return grouped_docs.unionByName(empty_docs, allowMissingColumns=True).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(keeper.id = key.id, doc_id, keeper.id) AS component_id",
        "n_links",
        "key",
        "keeper",
    )


def _iter_shingle_sets(column: pa.Array, width: int) -> Iterator[ShingleSets]:
    """Yield the shingle sets of a text column, in batches of a few megabytes of text."""
    blocks = TextBlock.of(column).parts()
    while batch := [
        build_shingle_sets(block, width) for block in islice(blocks, _BLOCKS_PER_DEAL)
    ]:
        yield ShingleSets(*map(np.concatenate, zip(*batch)))


def _summarize_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return (doc_id, key, digest, size) for each document's shingle set."""

    @F.arrow_udf("digest long, size long")
    def summarize(column: pa.Array) -> pa.Array:
        digests, sizes = zip(
            *((sets.digests, sets.sizes) for sets in _iter_shingle_sets(column, width))
        )
        fields = np.concatenate(digests), np.concatenate(sizes)
        return pa.StructArray.from_arrays(fields, ["digest", "size"])

    return texts.withColumn("set", summarize("text")).select("doc_id", "key", "set.*")


def _find_frequent_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """Return the shingles that are too frequent to count in one task, most frequent last.

    These hot keys are salted across all tasks and ranked after the counted shingles. Any fixed
    shingle order gives the same links, so the sampling and the limit only affect load balancing: a
    shingle beyond the limit accounts for at most a millionth of all occurrences.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sets in _iter_shingle_sets(batch["text"], width):
                yield pa.record_batch({"shingle": sets.shingles})

    sampled = texts.filter(
        F.pmod(F.xxhash64("key"), F.lit(_SAMPLED_ONE_IN)) == 0
    ).select("text")
    counts = (
        sampled.mapInArrow(explode_shingles, "shingle long").groupBy("shingle").count()
    )
    frequent = counts.filter(F.col("count") >= _COMMON_IN_SAMPLE).orderBy(
        F.desc("count"), "shingle"
    )
    return frequent.limit(_MAX_COMMON).toArrow()["shingle"].to_numpy()[::-1].copy()


def _build_candidates(
    texts: DataFrame, sets: DataFrame, width: int, share: Fraction
) -> DataFrame:
    """Return the sets with enough shared shingles to match, with those shingles and their home.

    Postings are packed into one row per bucket and batch, which halves the shuffle size compared
    with one row per shingle.
    """
    total_shingles = sets.agg(F.sum("size")).first()[0] or 0
    n_partitions = skew.get_shuffle_partitions(texts.sparkSession)
    n_buckets = max(math.ceil(total_shingles / _SHINGLES_PER_BUCKET), n_partitions)
    frequent = _find_frequent_shingles(texts, width)

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_sets in _iter_shingle_sets(batch["text"], width):
                is_first = np.zeros(len(batch_sets.sizes), bool)
                is_first[np.unique(batch_sets.digests, return_index=True)[1]] = True
                shingles = batch_sets.shingles[np.repeat(is_first, batch_sets.sizes)]
                digests = np.repeat(batch_sets.digests, batch_sets.sizes * is_first)
                salted_keys = np.where(
                    np.isin(shingles, frequent), shingles ^ digests, shingles
                )
                yield _pack_postings(
                    salted_keys % n_buckets, digests, shingles=shingles
                )

    def rank_bucket(rows: pa.Table) -> pa.Table:
        digests, shingles, ranks = _rank_shared_shingles(
            *_unpack_postings(rows, "shingles"), frequent
        )
        packed = _pack_postings(
            digests % n_buckets, digests, shingles=shingles, ranks=ranks
        )
        return pa.Table.from_batches([packed])

    def assemble_bucket(rows: pa.Table, set_stats: pa.Table) -> pa.Table:
        return _assemble_candidates(
            *_unpack_postings(rows, "shingles", "ranks"), set_stats, share
        )

    postings_schema = "bucket long, digests binary, runs binary, shingles binary"
    shared_postings = (
        texts.select("text")
        .mapInArrow(emit_postings, postings_schema)
        .groupBy("bucket")
        .applyInArrow(rank_bucket, f"{postings_schema}, ranks binary")
    )
    bucketed_sets = sets.selectExpr(
        f"pmod(digest, {n_buckets}L) AS bucket", "digest", "size", "copies"
    )
    cogrouped = shared_postings.groupBy("bucket").cogroup(
        bucketed_sets.groupBy("bucket")
    )
    return cogrouped.applyInArrow(
        assemble_bucket,
        "digest long, size long, copies long, home long, prefix array<long>, rest binary",
    )


def _rank_shared_shingles(
    digests: np.ndarray, shingles: np.ndarray, frequent: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the postings of shared shingles, sorted by set, with ranks that grow with frequency."""
    order = np.argsort(shingles)
    counts = np.diff(run_offsets(shingles[order]))
    order = order[np.repeat(counts > 1, counts) | np.isin(shingles[order], frequent)]
    order = order[np.argsort(digests[order], kind="stable")]
    order = order[run_offsets(digests[order], shingles[order])[:-1]]
    shingles = shingles[order]
    digests = digests[order]

    distinct, inverse, ranks = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    _, frequent_idx, frequent_ranks = np.intersect1d(
        distinct, frequent, True, return_indices=True
    )
    ranks[frequent_idx] = (1 << 62) + frequent_ranks
    is_shared = ranks[inverse] > 1
    return digests[is_shared], shingles[is_shared], ranks[inverse][is_shared]


def _assemble_candidates(
    digests: np.ndarray,
    shingles: np.ndarray,
    ranks: np.ndarray,
    sets: pa.Table,
    share: Fraction,
) -> pa.Table:
    """Sort each set's shared shingles by rank and split them into a prefix and a suffix (`rest`).

    Similar sets share at least one prefix shingle (prefix filtering). A set's home is the maximum
    hash from the last prefix shingle onward, so that the few rare shingles in which near-duplicates
    differ do not affect it.
    """
    sets = sets.sort_by("digest")
    set_ids = np.searchsorted(sets["digest"].to_numpy(), digests)
    lengths = np.bincount(set_ids, minlength=len(sets))
    prefix_lengths = lengths - min_overlap(sets["size"].to_numpy(), share) + 1
    is_candidate = prefix_lengths > 0
    posting_idx = np.flatnonzero(is_candidate[set_ids])
    ordered = shingles[
        posting_idx[
            np.lexsort(
                (shingles[posting_idx], ranks[posting_idx], set_ids[posting_idx])
            )
        ]
    ]
    offsets = lengths_to_offsets(lengths[is_candidate])
    ranges = list(
        zip(offsets, offsets[:-1] + prefix_lengths[is_candidate], offsets[1:])
    )
    prefixes = [ordered[start:split] for start, split, _ in ranges]
    return pa.table(
        {
            **{
                name: sets[name].to_numpy()[is_candidate]
                for name in ("digest", "size", "copies")
            },
            "home": pa.array(
                [ordered[split - 1 : end].max() for _, split, end in ranges], pa.int64()
            ),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "rest": pa.array(
                [ordered[split:end].tobytes() for _, split, end in ranges], pa.binary()
            ),
        }
    )


def _assign_hosts(candidates: DataFrame, share: Fraction) -> DataFrame:
    """Assign each set to its home partition and to higher-keyed ones that may contain a match.

    Returns (digest, host, at_home, weight).
    """
    weighted = candidates.withColumn("weight", F.col("size") + _SET_WEIGHT)
    postings = weighted.selectExpr(
        "digest", "size", "weight", "home", "explode(prefix) AS shingle"
    )
    hosts = postings.groupBy("shingle", F.col("home").alias("host")).agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest")
    )
    grid = skew.Grid(
        skew.measure(postings, ["shingle"]), skew.measure(hosts, ["shingle"])
    )
    numerator = share.numerator
    denominator = share.denominator
    replicas = (
        grid.join(postings, hosts)
        .filter("host > home")
        .filter(
            f"{denominator} * largest >= {numerator} * size AND {denominator} * size >= {numerator} * smallest"
        )
        .selectExpr("digest", "host", "false AS at_home", "weight")
        .distinct()
    )
    return replicas.union(weighted.selectExpr("digest", "home", "true", "weight"))


def _find_links(
    candidates: DataFrame, visits: DataFrame, lot_weight: int, share: Fraction
) -> DataFrame:
    """Return materialized (digest, links, root) rows, one per set and clique or cell linking it."""
    host_distribution = skew.measure(visits, ["host"], min_slice_rows=_MIN_SLICE_ROWS)
    clique_links, assignments = resolve_cliques(
        candidates, visits, host_distribution, lot_weight, share
    )
    cell_links = _join_cells(
        _partition_into_cells(candidates, assignments, host_distribution, lot_weight),
        share,
    )
    links = materialize(cell_links.union(clique_links))
    release(clique_links, assignments)
    return links


def _partition_into_cells(
    candidates: DataFrame,
    visits: DataFrame,
    host_distribution: skew.KeyDistribution,
    lot_weight: int,
) -> DataFrame:
    """Hash-partition each host's sets into chunks (`lot`) and replicate each set to its cells.

    Resident sets (see `resolve_cliques`) take the first chunks. In cell (i, j), the sets of chunk j
    probe the resident sets of chunk i <= j. The first non-resident chunk is merged with the last
    resident chunk, so a typical host needs only one cell.
    """
    chunk_counts = visits.groupBy("host").agg(
        F.expr(f"ceil(sum(if(resident, weight, 0)) / {lot_weight}) AS resident_lots"),
        F.expr(
            f"greatest(ceil(sum(if(resident, 0, weight)) / {lot_weight}), 1) AS guest_lots"
        ),
    )
    chunk_sql = """if(resident, pmod(xxhash64(digest), resident_lots),
        resident_lots - 1 + pmod(xxhash64(digest), guest_lots))"""
    paired_chunks_sql = (
        "sequence(0, resident_lots - 1 + if(resident, guest_lots - 1, 0))"
    )
    cell_assignments = (
        skew.salted_lookup_join(
            visits, chunk_counts.filter("resident_lots > 0"), host_distribution, "inner"
        )
        .selectExpr(
            "*", f"{chunk_sql} AS lot", f"explode({paired_chunks_sql}) AS other"
        )
        .selectExpr(
            "digest",
            "host",
            "at_home",
            "least(lot, other) AS indexed_lot",
            "greatest(lot, other) AS probing_lot",
            "resident AND lot <= other AS indexed",
            "lot >= other AS probing",
        )
    )
    return cell_assignments.join(candidates.drop("home"), "digest")


def _join_cells(cells: DataFrame, share: Fraction) -> DataFrame:
    """Return (digest, links, root) for each cell's linked sets; `root` represents their component.

    A pair of two guest sets is skipped, because it is counted in the higher of their two home
    partitions.
    """

    def join_cell(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("digest")
        digests, sizes, copies, at_home, indexed, probing = (
            rows[name].to_numpy()
            for name in ("digest", "size", "copies", "at_home", "indexed", "probing")
        )
        sets = decode_shingles(rows["prefix"], rows["rest"])
        lengths = np.array([len(elements) for elements in sets])
        cell = JoinCell(np.concatenate(sets), lengths, sizes, indexed, share)
        link_counts = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        for probe, matches in cell.answers(probing):
            neighbors = matches[matches < probe] if indexed[probe] else matches
            if not at_home[probe]:
                neighbors = neighbors[at_home[neighbors]]
            link_counts[probe] += copies[neighbors].sum()
            link_counts[neighbors] += copies[probe]
            merge_mask = np.zeros(len(rows), bool)
            merge_mask[roots[neighbors]] = merge_mask[roots[probe]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
        forest = pa.table(
            {"digest": digests, "links": link_counts, "root": digests[roots]}
        )
        return forest.filter(link_counts > 0)

    by_cell = cells.groupBy("host", "indexed_lot", "probing_lot")
    return by_cell.applyInArrow(join_cell, "digest long, links long, root long")


def _skew_aware_lookup(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    return skew.salted_lookup_join(
        rows, lookup_df, skew.measure(rows, [key], min_slice_rows=_MIN_SLICE_ROWS)
    )


def _pack_postings(
    buckets: np.ndarray, digests: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack postings into one row per bucket: 64-bit columns as bytes, `digests` run-length encoded."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets, digests = buckets[order], digests[order]
    row_bounds = run_offsets(buckets)
    run_bounds = run_offsets(buckets, digests, np.arange(len(order)) // _LONGEST_RUN)

    def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
        buffers = map(
            pa.py_buffer, [(values.itemsize * bounds).astype(np.int32), values]
        )
        return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, *buffers])

    return pa.record_batch(
        {
            "bucket": buckets[row_bounds[:-1]],
            "digests": to_binary_array(
                digests[run_bounds[:-1]], np.searchsorted(run_bounds, row_bounds)
            ),
            "runs": to_binary_array(
                np.diff(run_bounds).astype(np.uint8),
                np.searchsorted(run_bounds, row_bounds),
            ),
            **{
                name: to_binary_array(values[order], row_bounds)
                for name, values in columns.items()
            },
        }
    )


def _unpack_postings(rows: pa.Table, *column_names: str) -> list[np.ndarray]:
    """Decode the digests and the named columns from rows packed by `_pack_postings`."""

    def decode_column(name: str, dtype: type = np.int64) -> np.ndarray:
        return np.frombuffer(b"".join(rows[name].to_pylist()), dtype)

    return [
        np.repeat(decode_column("digests"), decode_column("runs", np.uint8)),
        *map(decode_column, column_names),
    ]
