"""Tests for the command-line interface."""

from datetime import date

import pytest

from gaugeflow import cli
from gaugeflow.catalog import JOBS
from gaugeflow.operators.splits import SplitStrategy
from gaugeflow.sources.outputs import OutputFolder
from gaugeflow.sources.service import WaterService
from gaugeflow.streaming.runner import MicroBatchConfig
from tests.comparing import collect_sorted_rows


def parse_job_arguments(line: str) -> dict:
    args = cli.build_parser().parse_args(line.split())
    return cli._build_kwargs(vars(args), JOBS[args.job])


@pytest.mark.parametrize(
    "line, expected",
    [
        ("clean_dataset in", {}),
        ("sample_collection in --start 2025-01-02", {"start": date(2025, 1, 2)}),
        ("historical_backfill in --states WI MN", {"states": ["WI", "MN"]}),
        (
            "train_mlp in --hidden-layers 8 4 --dropout 0",
            {"hidden_layers": [8, 4], "dropout": 0},
        ),
        ("live_feed_fetch in --service-url x", {"service": WaterService("x")}),
        (
            "audited_model_release in --split-test-year 2023",
            {"split": SplitStrategy("chronological", 2023)},
        ),
        (
            "batch_predict in --clip inf --no-floor",
            {"clip": float("inf"), "floor": False},
        ),
        (
            "stream_site_metrics in --pacing-poll-seconds 9",
            {"pacing": MicroBatchConfig(poll_seconds=9)},
        ),
    ],
)
def test_options_become_keyword_arguments(line, expected):
    assert parse_job_arguments(line) == expected


def test_job_using_external_service_requires_url(capsys):
    with pytest.raises(SystemExit):
        parse_job_arguments("database_exchange in")
    assert "--database-url" in capsys.readouterr().err


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_result_is_printed_or_saved(spark, odd_dir, output_dir, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["missing_by_site", odd_dir, "--limit", "2"])
    assert "missing_discharge_pct" in capsys.readouterr().out
    cli.main(["missing_by_site", odd_dir, "--limit", "2", "--save-to", output_dir])
    saved_df = OutputFolder(spark, output_dir).table("missing_by_site").read()
    assert collect_sorted_rows(saved_df, "rank_no") == [(1,), (2,)]
