"""Mix sources into one training order whose composition follows a curriculum.

Each source has a piecewise linear schedule: its weights at equally spaced knots from the start of
training to the end. The schedule's integral sets the source's share of the word budget, and its
shape sets when those words are consumed. A source's documents are shuffled and assigned consecutive
word offsets. Each is positioned where the source's cumulative demand reaches the document's
midpoint, and the mix is range-sorted by that position. Only built-in DataFrame functions are used.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countercheck.llm.rows import flatten_row
from countercheck.scale import skew
from countercheck.scale.ordered import scan_in_pieces
from countercheck.scale.scratch import materialize

_WORD_COUNT = r"bigint(coalesce(regexp_count(text, r'[^\x20\x09-\x0D]+'), 0))"
_DOCUMENTS_PER_BUCKET = 100_000
_BUCKETS_PER_TASK = 4


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Return (source, schedule), assigned round-robin to sources in code point order, null last."""
    sources = materialize(docs.select("source").distinct())
    numbered = scan_in_pieces(sources, [], [F.asc_nulls_last("source")])
    index = (F.col("position") - 1) % len(schedules)
    schedule_array = F.lit(
        [[float(weight) for weight in schedule] for schedule in schedules]
    )
    return numbered.select(
        "source", F.get(schedule_array, index.cast("int")).alias("schedule")
    )


def assign_positions(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Select `columns` of every document and add `size`, `source_size`, `target` and `draws`.

    `budget` times the corpus word count is allocated to the sources in proportion to their mean
    weights in `schedules` (source, schedule). Each `target` is capped at `max_epochs` times its
    source's size, and the excess is redistributed to the other sources. A draw (position, progress,
    epoch, words) is one occurrence of the document, centred `position` words into the mix, at
    `progress` from 0 to 1. Draws cover whole documents, except that a source's last draw is
    truncated at the target. The result does not depend on partitioning.

    A null source is treated like any other, and a source without a schedule gets no draws. Null and
    empty texts have size 0 and no draws. Duplicate rows are separate documents. Ids may be null.
    Existing columns with the same names as the four output columns are replaced.
    """
    n_knots = _validate_schedule_length(schedules)
    bucketed = _with_size_and_bucket(docs, columns)
    source_window = Window.partitionBy("origin").orderBy("cell")
    buckets = materialize(
        bucketed.groupBy("origin", "cell")
        .agg(F.sum("size").alias("cell_size"))
        .withColumn(
            "cell_offset", F.sum("cell_size").over(source_window) - F.col("cell_size")
        )
    )
    source_sizes = buckets.groupBy("origin").agg(
        F.sum("cell_size").alias("source_size")
    )
    source_schedules = schedules.selectExpr(
        "struct(source) AS origin", "schedule"
    ).distinct()
    scheduled = source_sizes.join(source_schedules, "origin", "left").withColumn(
        "schedule", F.coalesce("schedule", F.lit([0.0] * n_knots))
    )
    sources = materialize(
        _compute_source_demands(materialize(scheduled), budget, max_epochs)
    )
    knots = (
        sources.selectExpr("posexplode(rates)")
        .groupBy("pos")
        .agg(_deterministic_sum("col"))
    )
    total_rates = [float(rate) for _, rate in sorted(knots.collect())] or [0.0, 0.0]

    bucket_window = Window.partitionBy("origin", "cell").orderBy("lot")
    running_size = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    positioned = (
        bucketed.join(buckets.join(sources, "origin"), ["origin", "cell"])
        .withColumn("offset", F.col("cell_offset") + running_size - F.col("size"))
        .withColumn("draws", _compute_draws(math.ceil(max_epochs), total_rates))
    )
    return flatten_row(positioned, "size", "source_size", "target", "draws")


def build_training_order(positioned: DataFrame) -> DataFrame:
    """Explode the output of `assign_positions` to one row per draw, range-sorted by position.

    The draw's fields replace `draws`. Ties are broken by id and epoch.
    """
    exploded = positioned.select(
        F.struct("*").dropFields("draws").alias("row"), F.inline("draws")
    )
    rows = flatten_row(exploded, "position", "progress", "epoch", "words")
    return rows.orderBy("position", "doc_id", "epoch")


def _with_size_and_bucket(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each document with its word count (`size`), sort hash (`lot`) and bucket (`cell`).

    Buckets are contiguous hash ranges, so even the largest source is summed in small partitions.
    """
    n_tasks = skew.get_shuffle_partitions(docs.sparkSession)
    n_bits = max(
        docs.count() // _DOCUMENTS_PER_BUCKET, n_tasks * _BUCKETS_PER_TASK
    ).bit_length()
    return docs.select(
        F.struct(*columns).alias("row"),
        F.struct("source").alias("origin"),
        F.expr(_WORD_COUNT).alias("size"),
        F.xxhash64("doc_id", "text").alias("lot"),
    ).withColumn("cell", F.shiftright("lot", 64 - n_bits))


def _compute_source_demands(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's `target` and its demand `rates`, in words per step at each knot.

    Uses water-filling: sources reach their caps in ascending order of cap / weight. For each
    source, assuming that all earlier ones are capped gives a candidate fill level in words per unit
    of weight. The largest candidate is the actual level.
    """
    weight = _cumulative_demand(F.col("schedule"), F.size("schedule") - 1.0)
    weighted = sources.withColumns(
        {"weight": weight, "cap": F.col("source_size") * float(max_epochs)}
    )
    ranked = scan_in_pieces(
        weighted.withColumn("exact_weight", F.col("weight").cast("decimal(18, 9)")),
        [],
        [F.try_divide("cap", "weight").asc_nulls_last(), "origin"],
        ["source_size", "exact_weight"],
    )
    capped_words = f"{max_epochs} * (running_source_size - source_size)"
    words_left = f"{budget} * total_source_size - {capped_words}"
    weight_left = "total_exact_weight - running_exact_weight + exact_weight"
    fill_level = ranked.selectExpr(
        f"max(try_divide(double({words_left}), double({weight_left})))"
    )
    words_per_weight = F.try_divide("target", "weight")
    return ranked.withColumn(
        "target", F.least("cap", F.col("weight") * (fill_level.first()[0] or 0.0))
    ).select(
        "origin",
        "source_size",
        "target",
        F.transform("schedule", lambda w: F.zeroifnull(w * words_per_weight)).alias(
            "rates"
        ),
    )


def _validate_schedule_length(schedules: DataFrame) -> int:
    summary = (
        schedules.select("source", "schedule")
        .distinct()
        .selectExpr(
            "count(*) = count(DISTINCT struct(source))",
            "count(DISTINCT size(schedule)) <= 1",
            "count(*) = count_if(size(schedule) > 1 AND forall(schedule, w -> w BETWEEN 0 AND 1e6))",
            "coalesce(max(size(schedule)), 2)",
        )
    )
    *checks, n_knots = summary.first()
    if not all(checks):
        raise ValueError(
            "give each source one schedule of equally many weights from 0 to 1e6"
        )
    return n_knots


def _compute_draws(n_epochs: int, total_rates: list[float]) -> Column:
    """Compute a document's draws from its word `offset` within its source."""

    def start_offset(epoch: Column) -> Column:
        return epoch * F.col("source_size") + F.col("offset")

    def word_count(epoch: Column) -> Column:
        return F.least("size", F.round("target").cast("bigint") - start_offset(epoch))

    def assign_step(epoch: Column) -> Column:
        step = _inverse_cumulative_demand(
            F.col("rates"), start_offset(epoch) + (word_count(epoch) - 1) / 2
        )
        return F.struct(step.alias("step"), epoch.alias("epoch"))

    def assign_position(draw: Column) -> Column:
        return F.struct(
            F.round(_cumulative_demand(F.lit(total_rates), draw.step))
            .cast("bigint")
            .alias("position"),
            (draw.step / (len(total_rates) - 1)).alias("progress"),
            draw.epoch.alias("epoch"),
            word_count(draw.epoch).alias("words"),
        )

    active_epochs = F.filter(
        F.lit(list(range(n_epochs))), lambda epoch: word_count(epoch) > 0
    )
    return F.transform(F.transform(active_epochs, assign_step), assign_position)


def _cumulative_demand(rates: Column, step: Column) -> Column:
    """Integrate, up to `step`, the piecewise linear function with `rates` at steps 0, 1, ..."""

    def add_segment(total: Column, knot: Column) -> Column:
        fraction = F.greatest(F.least(step - knot, F.lit(1.0)), F.lit(0.0))
        return total + fraction * (
            rates[knot] + fraction * (rates[knot + 1] - rates[knot]) / 2
        )

    return F.aggregate(F.sequence(F.lit(0), F.size(rates) - 2), F.lit(0.0), add_segment)


def _inverse_cumulative_demand(rates: Column, demand: Column) -> Column:
    """Invert `_cumulative_demand`: consume whole segments, then solve a quadratic in the next."""

    def consume_segment(state: Column, knot: Column) -> Column:
        r0, r1 = rates[knot], rates[knot + 1]
        remaining = state.left - (r0 + r1) / 2
        root = F.sqrt(F.greatest(r0 * r0 + 2 * (r1 - r0) * state.left, F.lit(0.0)))
        partial_step = F.zeroifnull(F.try_divide(2 * state.left, r0 + root))
        fraction = (
            F.when(remaining >= 0, 1.0)
            .when(state.left > 0, partial_step)
            .otherwise(0.0)
        )
        return F.struct((state.step + fraction).alias("step"), remaining.alias("left"))

    initial_state = F.struct(F.lit(0.0).alias("step"), demand.alias("left"))
    return F.aggregate(
        F.sequence(F.lit(0), F.size(rates) - 2), initial_state, consume_segment
    ).step


def _deterministic_sum(col_name: str) -> Column:
    """Sum as decimals so that, unlike with doubles, the result does not depend on row order."""
    return F.sum(F.col(col_name).cast("decimal(28, 9)"))
