import pytest

from lanetally.cli import discover_jobs, main
from tests.compare import assert_matches_sql


def test_passes_options_to_job_and_writes_result(spark, awkward_tables, tmp_path):
    result_dir = str(tmp_path / "result")
    main(
        [
            "load_counts_filtered",
            awkward_tables,
            "--category=van",
            "--start=",
            "--end=",
            "--result-dir",
            result_dir,
        ]
    )
    assert_matches_sql(
        spark.read.parquet(result_dir),
        "FROM traffic_counts WHERE category = 'van'",
        awkward_tables,
    )


def test_parses_numeric_list_option_and_prints_result(spark, awkward_tables, capsys):
    main(["forecast_threshold_sweep", awkward_tables, "--levels", "0.75", "0.875"])
    assert "0.875" in capsys.readouterr().out


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())
