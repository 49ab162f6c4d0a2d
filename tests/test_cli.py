"""End-to-end CLI tests, from input files to printed output."""

import pyarrow.parquet as pq
import pytest

from countercheck import rules
from countercheck.cli import main
from countercheck.plans.catalog import REPORTS
from tests.support import make_arrow_table, utc_timestamp, write_tables

pytestmark = pytest.mark.usefixtures("spark")

LONG_NAME = "lost." * 100
EXPORTS = {
    "old.txt": f"date,kpi,1dotFact\nd,big,1000\nd,small,100\nd,{LONG_NAME},1\n",
    "new.txt": "date,kpi,2dotFact,note\nd,big,970,x\nd,small,97,x\n",
    "reports.txt": f"kpi\nbig\nsmall\n{LONG_NAME}\n",
}


@pytest.fixture
def exports(tmp_path) -> list[str]:
    for name, text in EXPORTS.items():
        (tmp_path / name).write_text(text)
    return [str(tmp_path / name) for name in EXPORTS]


def test_reconcile_writes_results_and_prints_summary_and_red_lists(
    exports, tmp_path, capsys
):
    assert main(["reconcile", *exports, str(tmp_path / "out"), "--ignore", "5"]) == 0
    stdout = capsys.readouterr().out
    assert {folder.name for folder in (tmp_path / "out").iterdir()} == set(
        rules.RESULT_FOLDERS
    )
    assert "Critical\t3\t2\t1\t0.0\t100.0" in stdout
    assert stdout.count("== ") == 7
    assert "d\tbig\t1000\t970\t3.0\tCritical\t30.0" in stdout
    assert "small" not in stdout


def test_restartable_run_detects_changed_inputs(exports, tmp_path, capsys):
    def run_and_list_files() -> set:
        assert (
            main(["reconcile", *exports, str(tmp_path / "out"), "--restartable"]) == 0
        )
        return set(tmp_path.glob("out/**/part-*"))

    assert run_and_list_files() == run_and_list_files()
    (tmp_path / "new.txt").write_text("date,kpi,2dotFact\nd,big,1\n")
    run_and_list_files()
    assert "d\tbig\t1000\t1\t99.9" in capsys.readouterr().out


def test_restartable_run_detects_changed_read_options(exports, tmp_path, capsys):
    def run_cli(output: str, *options: str) -> str:
        assert (
            main(
                [
                    "reconcile",
                    *exports,
                    str(tmp_path / output),
                    "--restartable",
                    *options,
                ]
            )
            == 0
        )
        return capsys.readouterr().out

    (tmp_path / "new.txt").write_text('date,kpi,2dotFact\n"two\nlines",big,1\n')
    assert (
        run_cli("out")
        != run_cli("out", "--multiline")
        == run_cli("fresh", "--multiline")
    )


def test_sql_command_queries_all_five_views(exports, capsys):
    query = """SELECT kpi, 1dotFact, 2dotFact, (SELECT count(*) FROM optionalkpifor1dot0) AS n
        FROM reportkpi JOIN secondtable USING (date, kpi) SEMI JOIN reportskpitable USING (kpi)
        WHERE kpi IN (SELECT kpi FROM firsttable) ORDER BY kpi DESC"""
    assert main(["sql", *exports, query]) == 0
    assert capsys.readouterr().out.endswith("small\t100\t97\t0\nbig\t1000\t970\t0\n")
    assert main(["sql", *exports, "SELECT * FROM thirdtable"]) == 2
    assert "The views are firsttable" in capsys.readouterr().err


def test_absent_check_prints_untruncated_values_and_writes_nothing(
    exports, tmp_path, capsys
):
    assert main(["absent-check", *exports]) == 0
    assert f"d\t{LONG_NAME}\t1\t3" in capsys.readouterr().out
    assert {path.name for path in tmp_path.iterdir()} == set(EXPORTS)


def test_swapped_exports_fail_before_writing_output(exports, tmp_path, capsys):
    baseline, candidate, reports = exports
    assert main(["reconcile", candidate, baseline, reports, str(tmp_path / "out")]) == 2
    assert "has no column 1dotFact" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_lists_prints_and_saves_reports(folders, tmp_path, capsys):
    assert main(["reports"]) == 0
    assert capsys.readouterr().out.splitlines()[::2] == list(REPORTS)
    assert main(["report", "conflicting_facts", folders["small"], "--show", "3"]) == 0
    assert len(capsys.readouterr().out.strip().splitlines()) == 5

    save_path = str(tmp_path / "red")
    assert (
        main(
            [
                "report",
                "red_lists",
                folders["small"],
                "--ignore",
                "500",
                "--save",
                save_path,
            ]
        )
        == 0
    )
    assert pq.read_table(save_path).to_pandas()["difference"].min() > 500


def test_rejects_unsupported_or_missing_options(capsys):
    assert main(["report", "band_shares", "tables", "--ignore", "5"]) == 2
    assert main(["stream", "red_alerts", "inbox", "output", "checkpoint"]) == 2
    assert main(["report", "export_validation", "tables"]) == 2
    stderr = capsys.readouterr().err
    assert "takes no --ignore" in stderr
    assert "needs --tables" in stderr
    assert "needs --output" in stderr


def test_scorecard_builds_then_updates_incrementally(tmp_path, capsys):
    rows = {"daily_baseline": [("2025-01-01", "k", "100")]}
    command = ["scorecard", write_tables(tmp_path, rows), str(tmp_path / "out")]
    assert main(command) == 0
    assert "2025-01-01\tOptional\t0\t1\t0\t0" in capsys.readouterr().out

    rows["daily_candidate"] = [("2025-01-01", "k", "90", utc_timestamp("2025-03-02"))]
    write_tables(tmp_path, rows)
    assert main([*command, "--since", "2025-03-01"]) == 0
    assert "2025-01-01\tOptional\t1\t0\t0\t1" in capsys.readouterr().out


def test_stream_processes_available_data_and_stops(tmp_path):
    change = (1, "2025-01-01", "k", "5", "upsert", utc_timestamp("2025-01-02"))
    (tmp_path / "restatements").mkdir()
    pq.write_table(
        make_arrow_table("restatements", [change]),
        tmp_path / "restatements" / "a.parquet",
    )
    paths = [str(tmp_path / name) for name in ("", "table", "checkpoint")]
    assert main(["stream", "restatement_upsert", *paths]) == 0
    assert pq.read_table(tmp_path / "table" / "rows")["fact2"].to_pylist() == ["5"]
