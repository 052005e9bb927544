"""Tests for the CLI and the Spark session's shared directory."""

import inspect
from types import SimpleNamespace

import pytest

from panelcast.cli import discover_jobs, main
from panelcast.models.selection import Thresholds
from panelcast.session import get_shared_dir
from panelcast.streaming.runner import Pace


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())


def test_every_job_requires_only_spark_and_data_dir():
    for job in discover_jobs().values():
        inspect.signature(job).bind("spark", "data_dir")


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_job_runs_with_cli_options(spark, tiny_dir, tmp_path, file_format):
    output = str(tmp_path / "result")
    options = ["--features", "log_gdp", "--output", output, "--format", file_format]
    main(["full_feature_table", tiny_dir, *options])
    output_df = spark.read.load(output, file_format, header=True)
    assert output_df.columns == ["country", "year", "gdp", "log_gdp"]


def test_cli_options_are_passed_to_job(spark):
    def job(spark, data_dir, target=None, window=None, thresholds=None, pace=None):
        """Record the received options."""
        received.extend([target, window, thresholds, pace])

    received = []
    options = (
        "--target fdi --window 3 --max-correlation 0.5 --files-per-batch 2 --buckets 7"
    )
    main(["job", "folder", *options.split()], {"job": job})
    assert received == [
        "fdi",
        3,
        Thresholds(max_correlation=0.5),
        Pace(files_per_batch=2, buckets=7),
    ]


def test_missing_input_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="Run ingest_indicator_panel first"):
        main(["crisis_flags", str(tmp_path)])


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
