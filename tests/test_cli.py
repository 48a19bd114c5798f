"""Tests for the command-line interface."""

import pytest

from permitloom.cli import discover_jobs, main
from tests.helpers import add_rows, permit, make_territory_rows, collect_sorted_rows


def test_runs_job_with_options_and_prints_output_path(spark, tmp_path, capsys):
    territories = make_territory_rows(("Oakfield", "Ann"))
    data_dir = add_rows(
        tmp_path, permits=map(permit, range(3)), territories=territories
    )
    main(
        [
            "batch_positions",
            "--input",
            data_dir,
            "--output",
            data_dir,
            "--batch-size",
            "2",
        ]
    )
    result_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert collect_sorted_rows(result_df, "batch_no", "pos") == [(0, 0), (0, 1), (1, 0)]


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["header_drift", "--input", str(tmp_path), "--output", str(tmp_path)])
    assert exc_info.value.code == 1
    assert "no table 'uploads'" in capsys.readouterr().err


def test_missing_sheet_exits_with_error_message(spark, tmp_path, capsys):
    io_args = ["--input", str(tmp_path), "--output", str(tmp_path)]
    with pytest.raises(SystemExit) as exc_info:
        main(["sheet_file_import", *io_args, "--landing-dir", f"{tmp_path}/march.xlsx"])
    assert exc_info.value.code == 1
    assert f"no file or folder at {tmp_path}/march.xlsx" in capsys.readouterr().err


def test_every_job_supports_help_flag(capsys):
    for args in [[], *([name] for name in discover_jobs())]:
        with pytest.raises(SystemExit) as exc_info:
            main([*args, "--help"])
        assert exc_info.value.code == 0
    assert "--crm-url" in capsys.readouterr().out
