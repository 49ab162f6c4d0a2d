"""Tests for streaming jobs, covering restarts, batch replay, late data and duplicate rows."""

import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from countercheck.scale import skew
from countercheck.streaming.catalog import STREAM_JOBS
from countercheck.streaming.io import StreamSink
from countercheck.streaming.repeats import deduplicate_within_batches
from tests.support import (
    make_arrow_table,
    create_large_scale_session,
    assert_rows_equal,
    utc_timestamp,
    submit_parametrized_runs,
    work_done,
    write_tables,
)

JANUARY, MARCH = "2025-01-01", "2025-03-31"
EARLY = utc_timestamp("2025-01-02 03:00")
LATE = utc_timestamp("2025-04-01 23:00")
BASELINE = [
    (JANUARY, "listed", "100"),
    (MARCH, "listed", "200"),
    (MARCH, "unlisted", "100"),
    (MARCH, "never", "1"),
]
FIRST_BATCH = [(MARCH, "listed", "198", LATE), (MARCH, "unlisted", "50", LATE)]
SECOND_BATCH = [
    FIRST_BATCH[0],
    (JANUARY, "listed", "90", LATE),
    ("unknown", "listed", "N/A", EARLY),
]

DELIVERIES = {
    "kpi_candidate": (
        [row[:3] for row in FIRST_BATCH],
        [row[:3] for row in SECOND_BATCH],
    ),
    "daily_candidate": (FIRST_BATCH, SECOND_BATCH),
    "daily_baseline": (BASELINE[:2], BASELINE),
    "restatements": (
        [
            (2, MARCH, "gone", None, "delete", LATE),
            (3, MARCH, "moved", "1", "upsert", EARLY),
        ],
        [
            (1, MARCH, "gone", "5", "upsert", EARLY),
            (4, MARCH, "moved", "2", "upsert", EARLY),
        ],
    ),
}
EXPECTED = {
    "red_alerts": [
        (MARCH, "listed", "200", "198", 1.0, 2.0, "r1"),
        (JANUARY, "listed", "100", "90", 10.0, 10.0, "r3"),
    ],
    "band_counts": [
        ("Critical", "ok", 1),
        ("Critical", "r1", 1),
        ("Critical", "r3", 2),
        ("Critical", "none", 2),
        ("Optional", "r3", 1),
    ],
    "absent_tracker": [
        ("listed", True, 3, EARLY, LATE),
        ("never", False, 0, None, None),
    ],
    "daily_match": [
        ("listed", datetime.date(2025, 1, 1), "100", "90", 10.0, 10.0),
        ("listed", datetime.date(2025, 3, 31), "200", "198", 2.0, 1.0),
        ("unlisted", datetime.date(2025, 3, 31), "100", "50", 50.0, 50.0),
    ],
    "restatement_upsert": [
        ("gone", MARCH, None, True, 2, LATE),
        ("moved", MARCH, "2", False, 4, EARLY),
    ],
    "load_lateness": [(LATE, 3, 0, 1, 90), (EARLY, 1, 1, 0, None)],
}


def delete_first_commit(checkpoint_dir: Path) -> None:
    """Delete the first commit to simulate a crash between writing a batch and committing it."""
    for name in ("0", ".0.crc"):
        (checkpoint_dir / "commits" / name).unlink()


@pytest.fixture(scope="module")
def tables_seen(request, spark, tmp_path_factory):
    """Capture each job's output after the first batch, after its replay, and after the second batch."""
    root = tmp_path_factory.mktemp("streams")
    static_tables = dict.fromkeys(("kpi_baseline", "daily_baseline"), BASELINE)
    tables_dir = write_tables(
        root, {**static_tables, "report_kpis": [("listed",), ("never",)]}
    )

    def run_job(name: str) -> list[list]:
        job = STREAM_JOBS[name]
        job_dir = root / name
        session = create_large_scale_session(spark)
        session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        sink = StreamSink(str(job_dir / "table"), str(job_dir / "checkpoint"))

        def write_batch(batch_index: int) -> None:
            for table in job.arriving:
                (job_dir / table).mkdir(parents=True, exist_ok=True)
                arrow_table = make_arrow_table(table, DELIVERIES[table][batch_index])
                pq.write_table(arrow_table, job_dir / table / f"{batch_index}.parquet")

        def process_available() -> list:
            return job.start(session, str(job_dir), tables_dir, sink).finish().collect()

        write_batch(0)
        first_output = process_available()
        delete_first_commit(job_dir / "checkpoint")
        replayed_output = process_available()
        write_batch(1)
        return [first_output, replayed_output, process_available()]

    return submit_parametrized_runs(request, run_job)


def test_running_job_publishes_each_batch_without_changing_session_conf(
    spark, tmp_path
):
    tables_dir = write_tables(
        tmp_path, {"daily_baseline": BASELINE, "report_kpis": [("listed",)]}
    )
    source_dir = tmp_path / "daily_candidate"
    source_dir.mkdir()
    sink = StreamSink(f"{tables_dir}/table", f"{tables_dir}/checkpoint", "1 second", 1)
    original_conf = spark.conf.getAll
    job = STREAM_JOBS["absent_tracker"].start(spark, tables_dir, tables_dir, sink)
    try:
        assert spark.conf.getAll == original_conf
        assert_rows_equal(job.read().select("delivered", "date_count"), [(False, 0)])
        for date_count, rows in {1: FIRST_BATCH, 3: SECOND_BATCH}.items():
            pq.write_table(
                make_arrow_table("daily_candidate", rows), source_dir / "_incomplete"
            )
            (source_dir / "_incomplete").rename(source_dir / f"{date_count}.parquet")
            job.query.processAllAvailable()
            assert_rows_equal(
                job.read().select("delivered", "date_count"), [(True, date_count)]
            )
    finally:
        job.query.stop()


def test_stateful_job_uses_configured_state_partitions(spark, tmp_path):
    (tmp_path / "daily_candidate").mkdir()
    pq.write_table(
        make_arrow_table("daily_candidate", FIRST_BATCH),
        tmp_path / "daily_candidate/1.parquet",
    )
    sink = StreamSink(f"{tmp_path}/table", f"{tmp_path}/checkpoint", state_partitions=1)
    job = STREAM_JOBS["load_lateness"].start(spark, str(tmp_path), str(tmp_path), sink)
    job.finish()
    assert job.query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 1


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_batch_replay_is_idempotent(tables_seen, name):
    first_output, replayed_output, _ = tables_seen[name,].result()
    assert first_output
    assert_rows_equal(replayed_output, first_output)


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_includes_late_rows_and_ignores_duplicates(tables_seen, name):
    assert_rows_equal(tables_seen[name,].result()[-1], EXPECTED[name])


def test_emits_all_alerts_for_batch_with_many_malformed_dates(spark, tmp_path):
    dates = [f"period {n}" for n in range(1500)]
    static_tables = {
        "daily_baseline": [(date, "k", "100") for date in dates],
        "report_kpis": [("k",)],
    }
    tables_dir = write_tables(tmp_path, static_tables)
    (tmp_path / "daily_candidate").mkdir()
    batch = make_arrow_table("daily_candidate", [(date, "k", "90") for date in dates])
    pq.write_table(batch, tmp_path / "daily_candidate" / "all.parquet")
    sink = StreamSink(f"{tables_dir}/table", f"{tables_dir}/checkpoint")
    alerts_df = (
        STREAM_JOBS["red_alerts"].start(spark, tables_dir, tables_dir, sink).finish()
    )
    assert_rows_equal(alerts_df.select("kpi_date"), [(date,) for date in dates])


def add_file_and_run(
    spark, base_dir: Path, job_name: str, table_name: str, rows: list[tuple]
):
    """Add a file to the source directory and run the job until all available data is processed."""
    source_dir = base_dir / "inbox" / table_name
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
    )
    sink = StreamSink(f"{base_dir}/table", f"{base_dir}/checkpoint")
    return (
        STREAM_JOBS[job_name]
        .start(spark, f"{base_dir}/inbox", str(base_dir), sink)
        .finish()
    )


def test_daily_match_handles_late_baseline_and_salts_hot_key(
    spark, tmp_path, monkeypatch
):
    original_join, grids = skew.Grid.join, []
    monkeypatch.setattr(
        skew.Grid,
        "join",
        lambda grid, *args: grids.append(grid) or original_join(grid, *args),
    )
    hot_rows = [(MARCH, "gauge", str(n)) for n in range(1000)]
    assert add_file_and_run(
        spark, tmp_path, "daily_match", "daily_candidate", hot_rows
    ).isEmpty()
    mismatches_df = add_file_and_run(
        spark, tmp_path, "daily_match", "daily_baseline", hot_rows
    )
    assert mismatches_df.count() == 1000 * 999
    assert any(
        grid.left_load.has_hot_keys and grid.right_load.has_hot_keys for grid in grids
    )


def test_daily_match_shuffle_is_bounded(spark, tmp_path):
    session, num_rows = spark.newSession(), 20_000
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    baseline = [(MARCH, f"kpi {n}", "100") for n in range(num_rows)]
    candidate = [(MARCH, "kpi 0", "90"), *baseline[1:]]
    add_file_and_run(session, tmp_path, "daily_match", "daily_baseline", baseline)
    with work_done(session, tmp_path / "events") as metrics:
        mismatches_df = add_file_and_run(
            session, tmp_path, "daily_match", "daily_candidate", candidate
        )
    assert_rows_equal(
        mismatches_df.select("kpi", "fact1", "fact2"), [("kpi 0", "100", "90")]
    )
    assert metrics["shuffled"] < 5 * (len(baseline) + len(candidate))


def test_band_counts_reads_and_shuffle_are_bounded(spark, tmp_path):
    session, num_rows = spark.newSession(), 20_000
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    old_rows, new_rows = (
        [(MARCH, f"kpi {n}", fact) for n in range(num_rows)] for fact in ("100", "90")
    )
    write_tables(tmp_path, {"kpi_baseline": old_rows, "report_kpis": [("kpi 0",)]})
    add_file_and_run(session, tmp_path, "band_counts", "kpi_candidate", old_rows)
    with work_done(session, tmp_path / "events") as metrics:
        counts_df = add_file_and_run(
            session, tmp_path, "band_counts", "kpi_candidate", new_rows
        )
    pair_counts = {"Critical": 1, "Optional": num_rows - 1}
    assert_rows_equal(
        counts_df,
        [
            (status, band, n)
            for status, n in pair_counts.items()
            for band in ("ok", "r3")
        ],
    )
    assert metrics["read"] < 11 * num_rows and metrics["shuffled"] < 10 * num_rows


@pytest.mark.parametrize("salted", [False, True])
def test_band_counts_deduplicates_rows_with_null_and_empty_values(
    spark, tmp_path, salted
):
    session = create_large_scale_session(spark) if salted else spark
    baseline = [
        (None, name, "100") for name in ("listed", "listed", "unlisted", "", None)
    ]
    write_tables(
        tmp_path, {"kpi_baseline": baseline, "report_kpis": [("listed",), (None,)]}
    )
    first_batch = [
        (None, name, fact)
        for name in ("listed", "unlisted", None)
        for fact in (None, "90")
    ]
    second_batch = [
        *first_batch,
        (MARCH, "listed", "90"),
        ("", "unlisted", "90"),
        (None, "", ""),
    ]

    def process_batch(rows: list[tuple]):
        return add_file_and_run(session, tmp_path, "band_counts", "kpi_candidate", rows)

    critical_counts = [("Critical", "none", 1), ("Critical", "r3", 1)]
    assert_rows_equal(process_batch([]), [])
    assert_rows_equal(
        process_batch(first_batch * 5),
        [*critical_counts, ("Optional", "none", 1), ("Optional", "r3", 1)],
    )
    for rows in (second_batch, first_batch):
        assert_rows_equal(
            process_batch(rows),
            [*critical_counts, ("Optional", "none", 2), ("Optional", "r3", 2)],
        )


@pytest.mark.parametrize("job", ["red_alerts", "band_counts", "absent_tracker"])
def test_single_row_batch_avoids_full_scan_and_shuffle_of_static_tables(
    spark, tmp_path, job
):
    num_rows, (stream_table,), (static_table, _) = (
        300_000,
        STREAM_JOBS[job].arriving,
        STREAM_JOBS[job].standing,
    )
    baseline = [(MARCH, f"kpi {n}", "100") for n in range(num_rows)]
    write_tables(
        tmp_path,
        {static_table: baseline, "report_kpis": [row[1:2] for row in baseline]},
    )
    initial_rows = add_file_and_run(
        spark, tmp_path, job, stream_table, [(MARCH, "kpi 1", "90")]
    ).collect()
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(scratch_dir.iterdir())
    with work_done(spark, tmp_path / "events") as metrics:
        updated_df = add_file_and_run(
            spark, tmp_path, job, stream_table, [(MARCH, "kpi 2", "90")]
        )
    assert metrics["shuffled"] < 200 and 0 < metrics["read"] < num_rows / 2
    assert set(scratch_dir.iterdir()) == existing_paths
    assert len(set(updated_df.collect()) - set(initial_rows)) == 1


def test_deduplicates_within_each_partition(spark):
    df = spark.range(6000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, NULL, id) AS fact"
    )
    unique_rows = [(n,) for n in range(6000) if n % 3]
    assert_rows_equal(deduplicate_within_batches(df), [(None,), (None,), *unique_rows])
