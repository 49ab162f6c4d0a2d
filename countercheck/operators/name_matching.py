"""Matching of lost (baseline-only) KPIs to new names after reformatting, typos or renames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countercheck.functions import names
from countercheck.operators.frames import union_fact_tables, set_digest, union_by_name
from countercheck.operators.name_runs import match_in_sorted_runs
from countercheck.operators.renames import resolve_renames
from countercheck.scale import skew
from countercheck.scale.scratch import materialize
from countercheck.scale.sieve import Sieve

_MAX_EDITS = 2
# Two edits count as far apart if at least this many characters separate them.
_FAR_EDIT_CHARS = 6
# Maps the prefix and suffix length columns to the SQL expression that reads the name from that end.
_DIRECTION_EXPRS = {"head": "kpi", "tail": "reverse(kpi)"}


def find_unmatched_names(baseline: DataFrame, candidate: DataFrame) -> DataFrame:
    """Return the names present in only one system, as (kpi, lost).

    `lost` is true for baseline-only names and false for new, candidate-only names.
    """
    names_df = union_by_name(
        baseline.selectExpr("kpi", "true AS is_old"),
        candidate.selectExpr("kpi", "false AS is_old"),
    )
    return (
        names_df.filter("kpi IS NOT NULL")
        .groupBy("kpi")
        .agg(F.min("is_old").alias("lost"), F.max("is_old").alias("in_baseline"))
        .filter("lost = in_baseline")
        .select("kpi", "lost")
    )


def match_name_variants(unmatched_df: DataFrame) -> DataFrame:
    """Match lost and new names that differ only in ASCII case, spaces, hyphens and underscores.

    A match is `ambiguous` if other matches share its normalized name (`plain_name`).
    """
    normalized_df = materialize(
        unmatched_df.withColumn("plain_name", names.normalize_name("kpi")).filter(
            "plain_name <> ''"
        )
    )
    lost_df = normalized_df.filter("lost").selectExpr(
        "plain_name", "kpi AS baseline_kpi"
    )
    new_df = normalized_df.filter("NOT lost").selectExpr(
        "plain_name", "kpi AS candidate_kpi"
    )
    ambiguity_df = normalized_df.groupBy("plain_name").agg(
        F.expr("count(*) > 2 AS ambiguous")
    )
    grid = skew.Grid.measure(lost_df, new_df, ["plain_name"])
    flagged_df = grid.left(lost_df).join(grid.everywhere(ambiguity_df), grid.cell)
    matches_df = flagged_df.join(grid.right(new_df), grid.cell)
    return matches_df.select("baseline_kpi", "candidate_kpi", "plain_name", "ambiguous")


def match_by_edit_distance(unmatched_df: DataFrame) -> DataFrame:
    """Find all pairs of lost and new names with a Levenshtein distance of one or two.

    Names are sorted twice, forwards and reversed, and compared within runs of bounded size. This
    shuffles each name twice, regardless of how many similar names exist, and misses only pairs
    that share a run in neither order. For those pairs, the common prefix is no longer than either
    name's `head` (an upper bound on the prefix it shares with other runs), and the common suffix
    is no longer than either name's `tail`.

    The remaining pairs are found with a deletion-neighborhood join. Two such names become equal
    after deleting from each at most the characters at the first and last mismatch. Joining on
    these deletion variants pairs only near-identical names, even if many others share a long
    prefix. Two edits are either close together, which requires the head and tail to cover almost
    the whole name, or far apart, which requires a lost and a new name to match again right after
    each edit. Most names meet neither condition and need no deletions.

    The join shuffles hashes instead of strings. A collision only adds a false positive, which the
    final Levenshtein check removes.
    """
    unmatched_df = materialize(unmatched_df).withColumn("name_id", F.xxhash64("kpi"))
    names_df = unmatched_df.select("kpi", "lost")
    names_df, forward_matches = match_in_sorted_runs(
        names_df, _MAX_EDITS, "head", backwards=False
    )
    names_df, reverse_matches = match_in_sorted_runs(
        names_df, _MAX_EDITS, "tail", backwards=True
    )
    within_run_pairs = forward_matches.union(reverse_matches).selectExpr(
        "xxhash64(baseline_kpi) AS lost_id", "xxhash64(candidate_kpi) AS new_id"
    )

    variants = _filter_to_shared_keys(
        _hash_deletion_variants(
            _near_edit_deletions(names_df).union(_far_edit_deletions(names_df))
        ),
        "remainder",
    )
    lost_variants = variants.filter("lost").selectExpr(
        "remainder", "name_id AS lost_id"
    )
    new_variants = variants.filter("NOT lost").selectExpr(
        "remainder", "name_id AS new_id"
    )
    variant_pairs = skew.Grid.measure(lost_variants, new_variants, ["remainder"]).join(
        lost_variants, new_variants
    )

    lost_names = unmatched_df.filter("lost").selectExpr(
        "name_id AS lost_id", "kpi AS baseline_kpi"
    )
    new_names = unmatched_df.filter("NOT lost").selectExpr(
        "name_id AS new_id", "kpi AS candidate_kpi"
    )
    edit_distance = F.levenshtein("baseline_kpi", "candidate_kpi", _MAX_EDITS).alias(
        "edits"
    )
    return (
        variant_pairs.select("lost_id", "new_id")
        .union(within_run_pairs)
        .distinct()
        .join(lost_names, "lost_id")
        .join(new_names, "new_id")
        .select("baseline_kpi", "candidate_kpi", edit_distance)
        .filter("edits > 0")
    )


def same_value_successors(baseline: DataFrame, candidate: DataFrame) -> DataFrame:
    """Match each lost KPI to the first new name, in code point order, with an identical series.

    A series is a KPI's set of (date, value) pairs with finite, non-zero values. `lost_names` and
    `new_names` count the names that share it, so a match is unambiguous if both are 1. Series are
    joined by digest, and names that share one are aggregated to avoid a many-to-many join.
    """
    values_df = (
        union_fact_tables(baseline, candidate, finite=True)
        .selectExpr(
            "kpi", "is_old", "kpi_date", "nullif(coalesce(old, new), 0) AS number"
        )
        .selectExpr(
            "kpi", "is_old", "nvl2(kpi_date, number, NULL) AS number", "kpi_date"
        )
        .distinct()
    )
    series_df = materialize(
        values_df.groupBy("kpi")
        .agg(
            F.expr("if(min(is_old) = max(is_old), min(is_old), NULL) AS lost"),
            F.count("number").alias("value_count"),
            set_digest("kpi_date", "number").alias("series"),
        )
        .filter("lost IS NOT NULL AND value_count > 0")
    )
    series_stats = series_df.groupBy("series").agg(
        F.expr("min(kpi) FILTER (WHERE NOT lost) AS candidate_kpi"),
        F.expr("count_if(lost) AS lost_names"),
        F.expr("count_if(NOT lost) AS new_names"),
    )
    lost_df = series_df.filter("lost")
    joined_df = skew.salted_lookup_join(
        lost_df, series_stats, skew.measure(lost_df, ["series"]), "inner"
    )
    return joined_df.filter("new_names > 0").selectExpr(
        "kpi AS baseline_kpi", "candidate_kpi", "value_count", "lost_names", "new_names"
    )


def explain_lost_kpis(
    baseline: DataFrame, candidate: DataFrame, renames: DataFrame
) -> DataFrame:
    """Return each lost KPI with its most likely `candidate_kpi` and the `cause`.

    Matches are ranked in this order: a logged rename to a name in the candidate, a normalized name
    match, one typo, two typos. `lead_count` is the number of distinct matching names.
    """
    unmatched_df = materialize(find_unmatched_names(baseline, candidate))
    renamed_df = resolve_renames(renames).filter("NOT circular")
    renamed_df = renamed_df.selectExpr(
        "old_kpi AS baseline_kpi", "final_kpi AS candidate_kpi"
    )
    candidate_kpis = candidate.selectExpr("kpi AS candidate_kpi").distinct()
    renamed_df = skew.salted_lookup_join(
        renamed_df,
        candidate_kpis,
        skew.measure(renamed_df, ["candidate_kpi"]),
        "left_semi",
    )
    matches_df = union_by_name(
        renamed_df.selectExpr("*", "0 AS doubt", "'renamed' AS cause"),
        match_name_variants(unmatched_df).selectExpr(
            "*", "1 AS doubt", "'respelled' AS cause"
        ),
        match_by_edit_distance(unmatched_df).selectExpr(
            "*", "1 + edits AS doubt", "'mistyped' AS cause"
        ),
        unmatched_df.filter("lost").selectExpr(
            "kpi AS baseline_kpi",
            "lost",
            f"{2 + _MAX_EDITS} AS doubt",
            "'unexplained' AS cause",
        ),
    )
    return (
        matches_df.groupBy("baseline_kpi")
        .agg(
            F.expr("min(struct(doubt, candidate_kpi, cause)) AS best"),
            F.expr("count(DISTINCT candidate_kpi) AS lead_count"),
            F.expr("bool_or(lost) AS lost"),
        )
        .filter("lost")
        .selectExpr(
            "baseline_kpi AS kpi", "best.cause", "best.candidate_kpi", "lead_count"
        )
    )


def _continuation_hash_sql(skip_chars: int | str) -> str:
    """Build SQL for a 40-bit hash of the first `size` characters of `text` and their continuation.

    The continuation is the next `_FAR_EDIT_CHARS` characters after skipping `skip_chars`.
    """
    continuation = f"substr(text, size + 1 + {skip_chars}, {_FAR_EDIT_CHARS})"
    return f"shiftrightunsigned(xxhash64(left(text, size), {continuation}), 24)"


def _shared_continuations(texts_df: DataFrame) -> DataFrame:
    """Return the continuation hashes where a lost and a new name match again after one edit."""
    return (
        texts_df.withColumn("size", F.explode("sizes"))
        .withColumn("next", F.expr("ascii(substr(text, size + 1, 1))"))
        .withColumn("skipped", F.expr("explode(array(0, 1))"))
        .groupBy(F.expr(_continuation_hash_sql("skipped")).alias("sequel"))
        .agg(F.expr("min(lost) <> max(lost) AND min(next) <> max(next) AS kept"))
        .filter("kept")
        .select("sequel")
    )


def _shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of `key` that occur for both a lost and a new name."""
    keys_df = df.groupBy(key).agg(F.expr("min(lost) <> max(lost) AS kept"))
    return keys_df.filter("kept").select(key)


def _filter_to_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Materialize the distinct rows whose hash `key` occurs for both a lost and a new name.

    The filter is approximate and admits a few false positives. Rows are numerous but cheap to
    recompute, so only the keys of the discarded rows are shuffled.
    """
    with Sieve(_shared_keys(df, key)) as key_filter:
        return materialize(df.filter(key_filter.passes(key)).distinct())


def _with_exclusive_ngrams(df: DataFrame) -> DataFrame:
    """Add `own`, the 0-based offsets of n-grams absent from the other side, and materialize."""
    offsets_sql = "sequence(0, length(kpi))"
    ngram_hashes = F.expr(
        f"transform({offsets_sql}, at -> xxhash64(substr(kpi, at + 1, {_FAR_EDIT_CHARS})))"
    )
    ngrams_df = df.select("lost", F.explode(ngram_hashes).alias("piece"))
    with Sieve(_shared_keys(ngrams_df, "piece")) as ngram_filter:
        exclusive_offsets = F.array_except(
            F.expr(offsets_sql), ngram_filter.places(ngram_hashes)
        )
        return materialize(df.withColumn("own", exclusive_offsets))


def _near_edit_deletions(names_df: DataFrame) -> DataFrame:
    """Generate deletion positions for a single edit or two nearby edits.

    Deletions apply only where the head and tail cover almost the whole name. The unmodified name
    is always included.
    """

    def explode_positions(sentinel: str, start: str, stop: str) -> Column:
        range_sql = f"if({start} <= {stop}, sequence({start}, {stop}), array())"
        return F.expr(f"explode(array({sentinel}) || {range_sql})")

    min_position = f"greatest(chars - tail - {_FAR_EDIT_CHARS}, 1)"
    max_position = f"least(if(first = 0, head, first) + {_FAR_EDIT_CHARS}, chars)"
    return (
        names_df.withColumn("chars", F.length("kpi"))
        .withColumn(
            "first", explode_positions("0", min_position, "least(head + 1, chars)")
        )
        .withColumn(
            "last",
            explode_positions(
                "chars + 1", "greatest(chars - tail, first + 1)", max_position
            ),
        )
        .select("kpi", "lost", "first", "last")
    )


def _far_edit_deletions(names_df: DataFrame) -> DataFrame:
    """Generate deletion positions for two distant edits, given a shared continuation at both ends.

    The end (head or tail) with the smaller total length is searched first, and the other only for
    the remaining names. The substring between the edits occurs in both names, so it cannot contain
    an n-gram that is exclusive to one side.
    """

    def explode_positions(end: str) -> Column:
        positions_sql = (
            f"transform(shared_{end}, n -> if(n % 2 = 1, int(n / 2) + 1, 0))"
        )
        return F.expr(f"explode(array_distinct({positions_sql}))")

    total_lengths = names_df.agg(
        *(F.sum(end).alias(end) for end in _DIRECTION_EXPRS)
    ).first()
    continuation_hashes = F.expr(
        f"flatten(transform(sizes, size -> array({_continuation_hash_sql(0)}, {_continuation_hash_sql(1)})))"
    )
    for end in sorted(_DIRECTION_EXPRS, key=lambda end: total_lengths[end] or 0):
        texts_df = names_df.selectExpr(
            "*", f"{_DIRECTION_EXPRS[end]} AS text", f"sequence(0, {end}) AS sizes"
        )
        with Sieve(_shared_continuations(texts_df)) as continuation_filter:
            annotated_df = texts_df.select(
                *names_df.columns,
                continuation_filter.places(continuation_hashes).alias(f"shared_{end}"),
            )
            names_df = materialize(annotated_df.filter(f"size(shared_{end}) > 0"))
    start = "if(first = 0, head, first)"
    stop = "chars - if(from_the_end = 0, tail, from_the_end)"
    return (
        _with_exclusive_ngrams(names_df)
        .withColumn("chars", F.length("kpi"))
        .withColumn("first", explode_positions("head"))
        .withColumn("from_the_end", explode_positions("tail"))
        .filter(
            f"NOT exists(own, at -> at >= {start} AND at + {_FAR_EDIT_CHARS} <= {stop})"
        )
        .selectExpr("kpi", "lost", "first", "chars + 1 - from_the_end AS last")
        .filter("first < last")
    )


def _hash_deletion_variants(deletions_df: DataFrame) -> DataFrame:
    """Hash each name after deleting the characters at positions `first` and `last`.

    Positions are 1-based. A position of 0 or past the end of the name deletes nothing.
    """
    middle_sql = "substr(kpi, first + 1, last - first - 1)"
    variant_sql = f"left(kpi, first - 1) || {middle_sql} || substr(kpi, last + 1)"
    return deletions_df.selectExpr(
        "xxhash64(kpi) AS name_id", "lost", f"xxhash64({variant_sql}) AS remainder"
    )
