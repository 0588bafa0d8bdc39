"""Tests for the command-line interface."""

import pytest

from feedlake import cli
from feedlake.schemas import FEED_RESPONSES
from feedlake.sources.layer import Lake
from tests.samples import response, rss
from tests.support import collect_column, list_data_files, write_rows


@pytest.fixture
def run(spark):
    def run_command(*argv):
        args = cli.parse_arguments([str(arg) for arg in argv])
        args.run(spark, args)

    return run_command


def test_daily_workflow_end_to_end(spark, run, tmp_path, capsys):
    root = tmp_path / "lake"
    landing = tmp_path / "landing"
    registry = tmp_path / "feeds.csv"
    registry.write_text("source,url\nalpha,https://alpha.example/feed\n")
    options = (
        "--lake",
        root,
        "--landing",
        landing,
        "--registry",
        registry,
        "--model",
        "keywords",
    )

    write_rows(
        landing / "1/part.parquet", FEED_RESPONSES, [response(1, rss("Strong start"))]
    )
    run("refresh", *options)
    # The ampersand is deliberately unescaped to simulate malformed XML.
    write_rows(
        landing / "2/part.parquet", FEED_RESPONSES, [response(2, rss("R&D slump"))]
    )
    run("stream", *options)
    run("recover", "--lake", root, "--model", "keywords")
    run("compact", "--lake", root)
    run("dashboard", "--lake", root)

    serving_df = spark.read.parquet(str(root / "serving"))
    assert sorted(collect_column(serving_df, "sentiment")) == ["negative", "positive"]
    assert len(list_data_files(root / "bronze")) == 1
    assert "| alpha|        2|" in capsys.readouterr().out


def test_migrate_loads_text_history_into_bronze(spark, run, awkward_dir, tmp_path):
    run("migrate", "--lake", tmp_path, "--input", f"{awkward_dir}/bronze_rows.parquet")
    assert Lake.under(spark, str(tmp_path)).bronze.read().count() == 300


def test_query_writes_result_to_output_path(spark, run, awkward_dir, tmp_path):
    run(
        "query",
        "daily_trend",
        "--data-dir",
        awkward_dir,
        "--output",
        tmp_path / "trend",
    )
    assert spark.read.parquet(str(tmp_path / "trend")).columns == [
        "pubdate",
        "headlines",
    ]


def test_load_model_resolves_specs_and_rejects_unknown_names(
    spark, run, awkward_dir, tmp_path
):
    model_path = tmp_path / "model"
    run(
        "train",
        "--input",
        f"{awkward_dir}/sentiment_labels.parquet",
        "--save-to",
        model_path,
    )
    texts_df = spark.sql("SELECT 'gain' AS text")
    for spec in (
        f"trained:{model_path}",
        f"weights:{awkward_dir}/tone_weights.parquet",
    ):
        assert cli.load_model(spark, spec).label(texts_df, "text").first().score > 0
    with pytest.raises(ValueError, match="Unknown model"):
        cli.load_model(spark, "best")
