"""Hot key detection and salting for skewed joins.

A single KPI, feed or formula may account for a large part of a table. Adaptive query execution
(AQE) splits a skewed key only if both join inputs come directly from a shuffle, which is not the
case once a side has been deduplicated. Hot keys are therefore detected in one counting pass and
salted explicitly.

The pass counts rows per hash bucket rather than per key, so its result size is bounded regardless
of key cardinality. A low-frequency key that shares a bucket with a hot key is simply salted too.
For a many-to-many join, the same pass also counts the output pairs per key, since a key with few
input rows can still produce most of the output. Salting never changes the result, and adds nothing
to the query plan when there are no hot keys.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# Keys with at most this many rows are never split.
MIN_SLICE_ROWS_SETTING = "spark.countercheck.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 40_000

# Rows fan out in a many-to-many join, so its minimum slice size is smaller by this factor.
_FAN_OUT = 20
_BUCKETS_PER_PARTITION = 64
_MAX_BUCKETS = 131_072
# A bucket above this multiple of the mean bucket size is hot and is split into slices of that size.
_SHARES_PER_SLICE = 4
# Output pairs allowed per grid cell, as a multiple of the minimum slice size (240,000 by default).
_PAIRS_PER_SLICE_ROW = 6
# Enough cells per task to distribute a key evenly. More would only increase row replication.
_CELLS_PER_TASK = 4

_LEFT_SALT = "left_salt"
_RIGHT_SALT = "right_salt"

TableWithKeys = tuple[DataFrame, Sequence[str]]


@dataclass(frozen=True)
class KeyDistribution:
    """The distribution of a table's rows over its keys. The default has no hot keys.

    `slices` maps each hot bucket to the number of slices (salt values) its rows are split into.
    `crowded` holds the buckets containing a key with thousands of rows on both sides of a
    many-to-many join.
    """

    keys: Sequence[str]
    rows: int = 0
    null_key_rows: int = 0
    buckets: int = 1
    slices: Mapping[int, int] = field(default_factory=dict)
    crowded: frozenset[int] = frozenset()

    @property
    def has_hot_keys(self) -> bool:
        return bool(self.slices)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows whose key is in a hot bucket."""
        if not self.has_hot_keys:
            return F.lit(False)
        return F.expr(f"{self._slice_count} > 1")

    def without_hot_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate hot-key rows, since duplicates get the same salt and would remain skewed."""
        if not self.has_hot_keys:
            return df
        is_hot = self.is_hot()
        return df.filter(~is_hot).unionByName(df.filter(is_hot).distinct())

    def deal(self, df: DataFrame, salt_col: str, by: Sequence[str]) -> DataFrame:
        """Add a salt column by hashing the `by` columns, so task retries are deterministic."""
        if not self.has_hot_keys:
            return df
        salt_sql = f"int(pmod(xxhash64({_join_with_commas(by)}), {self._slice_count}))"
        return df.withColumn(salt_col, F.expr(salt_sql))

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row of the opposite join side once per salt value of its key."""
        if not self.has_hot_keys:
            return df
        return df.withColumn(
            salt_col, F.expr(f"explode(sequence(0, {self._slice_count} - 1))")
        )

    def in_first_slice(self, salt_col: str) -> Column:
        """Return a predicate that is true for exactly one copy of each row from `replicate`."""
        return F.col(salt_col) == 0 if self.has_hot_keys else F.lit(True)

    @property
    def _slice_count(self) -> str:
        """SQL for a row's slice count: one constant-array lookup, however many buckets are hot."""
        counts = " ".join(
            str(self.slices.get(bucket, 1)) for bucket in range(self.buckets)
        )
        return f"CAST(split('{counts}', ' ') AS array<int>)[{_bucket_sql(self.keys, self.buckets)}]"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_evenly(df: DataFrame, *by: str) -> DataFrame:
    """Repartition across all shuffle partitions, for work that is expensive for its input size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *by)


def measure(
    df: DataFrame,
    keys: Sequence[str],
    at_most: float = math.inf,
    min_slice_rows: int = 0,
) -> KeyDistribution:
    """Measure the key distribution of one table.

    The scan is skipped if `at_most`, an upper bound on the row count, is too small for a hot key.
    """
    if at_most <= (min_slice_rows or _get_min_slice_rows(df.sparkSession)):
        return KeyDistribution(tuple(keys))
    return measure_key_distributions((df, keys), min_slice_rows=min_slice_rows)[0]


def measure_key_distributions(
    *tables: TableWithKeys,
    many_to_many: bool = False,
    weight: str = "1L",
    min_slice_rows: int = 0,
) -> list[KeyDistribution]:
    """Measure several (table, keys) pairs in one job that reads only the key columns.

    With `many_to_many`, the first two tables are the sides of a many-to-many join and are also
    split by the number of output pairs per key. `weight` names a column holding the number of rows
    each row represents, and `min_slice_rows` overrides the session setting. At most 131,072 rows
    are collected to the driver, regardless of data size.
    """
    spark = tables[0][0].sparkSession
    min_slice_rows = min_slice_rows or _get_min_slice_rows(spark, many_to_many)
    num_buckets = min(
        get_shuffle_partitions(spark) * _BUCKETS_PER_PARTITION, _MAX_BUCKETS
    )
    bucket_stats = _compute_bucket_sizes(
        tables, num_buckets, many_to_many, weight
    ).collect()

    distributions = []
    for index, (_, keys) in enumerate(tables):
        sizes = {row.bucket: row.rows[index] for row in bucket_stats}
        total_rows = sum(sizes.values())
        null_key_rows = sum(row.nulls[index] for row in bucket_stats)
        slice_rows = max(min_slice_rows, total_rows / num_buckets * _SHARES_PER_SLICE)
        slices = {
            b: math.ceil(n / slice_rows) for b, n in sizes.items() if n > slice_rows
        }
        distributions.append(
            KeyDistribution(tuple(keys), total_rows, null_key_rows, num_buckets, slices)
        )
    if many_to_many:
        distributions[:2] = _split_heavy_buckets(
            spark, distributions[:2], [row for row in bucket_stats if row.pairs]
        )
    return distributions


@dataclass(frozen=True)
class Grid:
    """Salting for a join in which a key may be hot on either or both sides.

    This is a fragment-and-replicate join. A hot key's left rows are salted across grid rows and its
    right rows across grid columns, so each matching pair of rows is joined in exactly one cell.
    """

    left_load: KeyDistribution
    right_load: KeyDistribution

    @classmethod
    def measure(
        cls, left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
    ) -> "Grid":
        """Build the grid for a many-to-many join of two tables."""
        return cls(
            *measure_key_distributions(
                (left_df, keys), (right_df, keys), many_to_many=True
            )
        )

    @classmethod
    def one_sided(cls, left_distribution: KeyDistribution) -> "Grid":
        """Build a one-column grid. No left row is replicated, so outer and anti joins are safe."""
        return cls(left_distribution, KeyDistribution(left_distribution.keys))

    @property
    def cell(self) -> list[str]:
        """The join columns. A leading hash sorts faster than names with a common prefix."""
        return [*self._added, *self.left_load.keys]

    def crowded_keys(self) -> KeyDistribution:
        """Return the keys with thousands of rows on both sides, whose join output is quadratic."""
        return replace(self.left_load, slices=dict.fromkeys(self.left_load.crowded, 2))

    def without(self, excluded: KeyDistribution) -> "Grid":
        """Return the grid for the rows that remain after removing the hot keys of `excluded`."""

        def drop_excluded_buckets(distribution: KeyDistribution) -> KeyDistribution:
            slices = {
                b: n for b, n in distribution.slices.items() if b not in excluded.slices
            }
            return replace(distribution, slices=slices)

        return Grid(
            drop_excluded_buckets(self.left_load),
            drop_excluded_buckets(self.right_load),
        )

    def left(self, df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
        """Salt the left side. Rows with equal `by` values (default: all columns) share cells."""
        return self._into_columns(self.left_load.deal(df, _LEFT_SALT, by or df.columns))

    def right(self, df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
        """Salt the right side."""
        return self._into_rows(self.right_load.deal(df, _RIGHT_SALT, by or df.columns))

    def everywhere(self, df: DataFrame) -> DataFrame:
        """Replicate a table with one row per key to every cell of that key."""
        return self._into_columns(self.left_load.replicate(df, _LEFT_SALT))

    def join(
        self, left_df: DataFrame, right_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Run a salted join on the keys. Join types other than inner require a `one_sided` grid."""
        if how != "inner" and self.right_load.has_hot_keys:
            raise ValueError(f"a {how} join cannot split the keys of its right side")
        return (
            self.left(left_df)
            .join(self.right(right_df), self.cell, how)
            .drop(*self._added)
        )

    def full_join_distinct(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Full outer join the distinct rows of both sides, with one shuffle per side.

        Adds `in_left` and `in_right`, which are true or null. A replicated row that is unmatched in
        one cell may still match in another. Each hot key therefore gets a marker row in its first
        slice, and a row is unmatched only if it joins neither a real row nor a marker there.
        """
        sides = (
            self._into_columns(
                _salt_with_markers(left_df, self.left_load, _LEFT_SALT, "in_left")
            ),
            self._into_rows(
                _salt_with_markers(right_df, self.right_load, _RIGHT_SALT, "in_right")
            ),
        )
        left_df, right_df = (side.repartition(*self.cell).distinct() for side in sides)
        return (
            left_df.join(right_df, self.cell, "full")
            .filter(F.coalesce("in_left", self.left_load.in_first_slice(_LEFT_SALT)))
            .filter(F.coalesce("in_right", self.right_load.in_first_slice(_RIGHT_SALT)))
            .drop(*self._added)
        )

    @property
    def _salts(self) -> list[str]:
        distributions = {_LEFT_SALT: self.left_load, _RIGHT_SALT: self.right_load}
        return [
            salt_col
            for salt_col, distribution in distributions.items()
            if distribution.has_hot_keys
        ]

    @property
    def _added(self) -> list[str]:
        return ["cell_hash", *self._salts] if self._salts else []

    def _into_columns(self, df: DataFrame) -> DataFrame:
        return self._hashed(self.right_load.replicate(df, _RIGHT_SALT))

    def _into_rows(self, df: DataFrame) -> DataFrame:
        return self._hashed(self.left_load.replicate(df, _LEFT_SALT))

    def _hashed(self, df: DataFrame) -> DataFrame:
        if not self._salts:
            return df
        return df.withColumn(
            "cell_hash", F.xxhash64(*self._salts, *self.left_load.keys)
        )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    distribution: KeyDistribution,
    how: str = "left",
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, salting the hot keys in `distribution`."""
    return Grid.one_sided(distribution).join(df, lookup_df, how)


def distinct_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a selective `salted_lookup_join` and deduplicate it. `df` may hold many duplicates."""
    key_distribution, row_distribution = measure_key_distributions(
        (df, keys), (df, df.columns)
    )
    return salted_lookup_join(
        row_distribution.without_hot_copies(df), lookup_df, key_distribution, how
    ).distinct()


def _salt_with_markers(
    df: DataFrame, distribution: KeyDistribution, salt_col: str, flag_col: str
) -> DataFrame:
    salted_df = distribution.deal(df, salt_col, df.columns).withColumn(
        flag_col, F.lit(True)
    )
    if not distribution.has_hot_keys:
        return salted_df
    hot_keys_df = df.filter(distribution.is_hot()).select(*distribution.keys).distinct()
    markers_df = hot_keys_df.withColumns({salt_col: F.lit(0), flag_col: F.lit(False)})
    return salted_df.unionByName(markers_df, allowMissingColumns=True)


def _compute_bucket_sizes(
    tables: Sequence[TableWithKeys], num_buckets: int, many_to_many: bool, weight: str
) -> DataFrame:
    """Count each table's `rows` and null-key rows (`nulls`) per `bucket`, in one scan per table.

    Among a bucket's keys that exceed the pair limit of one cell, `pairs` is the maximum pair count
    and `heaviest` is the maximum row count on each side. Only key hashes are shuffled for this.
    """
    num_join_sides = 2 if many_to_many else 0
    stack_args_by_df = defaultdict(list)
    for index, (df, keys) in enumerate(tables):
        has_null_sql = " OR ".join(f"{key} IS NULL" for key in keys)
        hash_sql = (
            f"xxhash64({_join_with_commas(keys)})"
            if index < num_join_sides
            else _bucket_sql(keys, num_buckets)
        )
        stack_args_by_df[df].append(f"{index}, {hash_sql}, {has_null_sql}")
    stacked_dfs = (
        df.selectExpr(
            f"stack({len(stack_args)}, {_join_with_commas(stack_args)}) AS (place, lot, has_null)",
            f"{weight} AS n",
        )
        for df, stack_args in stack_args_by_df.items()
    )
    count_cols = [f"n{index}" for index in range(len(tables))]
    counts_df = reduce(DataFrame.union, stacked_dfs).selectExpr(
        "lot",
        "has_null",
        *(
            f"if(place = {index}, n, 0) AS {col}"
            for index, col in enumerate(count_cols)
        ),
    )
    agg_exprs = [
        f"array({_join_with_commas(f'sum({col})' for col in count_cols)}) AS rows",
        f"array({_join_with_commas(f'sum(if(has_null, {col}, 0))' for col in count_cols)}) AS nulls",
    ]
    if many_to_many:
        counts_df = counts_df.groupBy("lot", "has_null").agg(
            *(F.sum(col).alias(col) for col in count_cols)
        )
        heavy_filter = f"FILTER (WHERE NOT has_null AND 1D * n0 * n1 > {_get_max_pairs_per_cell(counts_df.sparkSession)})"
        agg_exprs.append(f"max(1D * n0 * n1) {heavy_filter} AS pairs")
        agg_exprs.append(
            f"array(max(n0) {heavy_filter}, max(n1) {heavy_filter}) AS heaviest"
        )
    return counts_df.groupBy(F.expr(f"pmod(lot, {num_buckets}) AS bucket")).agg(
        *map(F.expr, agg_exprs)
    )


def _split_heavy_buckets(
    spark: SparkSession, sides: list[KeyDistribution], heavy_buckets: list[Row]
) -> list[KeyDistribution]:
    """Split `heavy_buckets` into roughly square cells, which minimizes row replication."""
    max_cells = _CELLS_PER_TASK * get_shuffle_partitions(spark)
    max_pairs_per_cell = _get_max_pairs_per_cell(spark)
    min_slice_rows = _get_min_slice_rows(spark, many_to_many=True)
    hot_on_both_sides = frozenset(
        row.bucket for row in heavy_buckets if min(row.heaviest) > min_slice_rows
    )
    slices_by_side = [dict(side.slices) for side in sides]
    for row in heavy_buckets:
        num_cells = min(math.ceil(row.pairs / max_pairs_per_cell), max_cells)
        grid_rows = min(
            math.ceil(math.sqrt(num_cells * row.heaviest[0] / row.heaviest[1])),
            num_cells,
        )
        for slices, num_slices in zip(
            slices_by_side, (grid_rows, math.ceil(num_cells / grid_rows))
        ):
            if num_slices > slices.get(row.bucket, 1):
                slices[row.bucket] = num_slices
    return [
        replace(side, slices=slices, crowded=hot_on_both_sides)
        for side, slices in zip(sides, slices_by_side)
    ]


def _get_max_pairs_per_cell(spark: SparkSession) -> int:
    return _PAIRS_PER_SLICE_ROW * _get_min_slice_rows(spark)


def _get_min_slice_rows(spark: SparkSession, many_to_many: bool = False) -> int:
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    return math.ceil(min_rows / _FAN_OUT) if many_to_many else min_rows


def _bucket_sql(keys: Sequence[str], num_buckets: int) -> str:
    return f"pmod(xxhash64({_join_with_commas(keys)}), {num_buckets})"


def _join_with_commas(values: Iterable) -> str:
    return ", ".join(map(str, values))
