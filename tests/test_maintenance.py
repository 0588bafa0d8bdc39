"""Tests for compaction, migration, key repair, upserts, backfills and previews."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from feedlake.functions.dates import DateRange
from feedlake.functions.keys import article_key
from feedlake.plans import compaction, migration, upsert
from feedlake.plans.key_repair import check_primary_key, repair_keys
from feedlake.plans.preview import preview
from feedlake.schemas import DATE, NEWS_DATA, build_schema
from feedlake.sources.folder import Folder
from feedlake.sources.layer import Layer
from feedlake.sources.tables import read_table
from tests import brute_force
from tests.samples import MORNING, create_poll_df
from tests.support import (
    assert_same_rows,
    collect_column,
    list_data_files,
    create_df,
    collect_rows,
    read_table_rows,
)

FRAGMENT_SCHEMA = build_schema("title", "source", "undeclared", load_date=DATE)
DAYS = (date(2024, 1, 1), date(2024, 1, 2), None)


@pytest.fixture
def fragmented(spark, tmp_path):
    """Return a layer with six partitions of three files each, duplicate rows and an undeclared column."""
    declared_schema = build_schema("title", "source", load_date=DATE)
    layer = Layer(
        spark, str(tmp_path / "my layer"), declared_schema, ("load_date", "source")
    )
    rows = [
        {
            "title": f"Story {i % 40}",
            "source": source,
            "undeclared": "x",
            "load_date": day,
        }
        for day in DAYS
        for source in ("", "a/b %41+é")
        for i in range(50)
    ]
    for _ in range(3):
        layer.append_clustered(
            create_df(spark, FRAGMENT_SCHEMA, rows), at_most=len(rows)
        )
    return layer


def read_all_rows(layer):
    return collect_rows(layer.with_all_fields().read())


def test_compaction_writes_one_file_per_partition_and_preserves_rows(fragmented):
    original_rows = read_all_rows(fragmented)
    original_files = list_data_files(fragmented.path)

    first_plan_df = compaction.compact(fragmented)
    compacted_files = list_data_files(fragmented.path)
    second_plan_df = compaction.compact(fragmented)

    assert (
        collect_column(first_plan_df, "files"),
        collect_column(second_plan_df, "files"),
    ) == ([3] * 6, [1] * 6)
    assert sorted(file.parent for file in compacted_files) == sorted(
        {file.parent for file in original_files}
    )
    assert list_data_files(fragmented.path) == compacted_files
    assert_same_rows(original_rows, read_all_rows(fragmented))
    (replaced_dir,) = Path(fragmented.path).glob("_compaction/*/replaced")
    assert list_data_files(replaced_dir) == original_files


def test_compaction_respects_date_range_and_target_size(fragmented):
    original_rows = read_all_rows(fragmented)
    original_files = list_data_files(fragmented.path)
    max_file_bytes = max(
        Path(fragmented.path, file).stat().st_size for file in original_files
    )

    plan_df = compaction.compact(
        fragmented, DateRange(end=DAYS[0]), target_bytes=2 * max_file_bytes
    )

    assert collect_column(plan_df, "wanted") == [2, 2]
    changed_files = list_data_files(fragmented.path) ^ original_files
    assert {file.parts[0] for file in changed_files} == {"load_date=2024-01-01"}
    assert_same_rows(original_rows, read_all_rows(fragmented))


@pytest.mark.parametrize("moves_before_stop", [0, 3, 10])
def test_interrupted_compaction_completes_on_next_run(
    fragmented, monkeypatch, moves_before_stop
):
    original_rows = read_all_rows(fragmented)
    original_move = Folder.move
    remaining_moves = iter(range(moves_before_stop))

    def move_or_fail(*args):
        if next(remaining_moves, None) is None:
            raise OSError("stopped")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move", move_or_fail)
        compaction.compact(fragmented)
    assert fragmented.read().count() >= len(original_rows)

    compaction.compact(fragmented)

    assert len(list_data_files(fragmented.path)) == 6
    assert_same_rows(original_rows, read_all_rows(fragmented))


def test_compaction_limits_concurrent_partition_swaps(fragmented, monkeypatch):
    original_move, file_count_deltas = Folder.move, []

    def move_and_record(*args):
        original_move(*args)
        file_count_deltas.append(len(list_data_files(fragmented.path)) - 18)

    monkeypatch.setattr(Folder, "move", move_and_record)
    compaction.compact(fragmented, swaps_at_once=1)
    assert file_count_deltas[:8] == [1, 0, -1, -2, -1, -2, -3, -4]


def test_compaction_replaces_nothing_if_row_counts_differ(fragmented, monkeypatch):
    original_files = list_data_files(fragmented.path)
    original_append = Layer.append
    monkeypatch.setattr(
        Layer, "append", lambda layer, df: original_append(layer, df.distinct())
    )
    with pytest.raises(RuntimeError, match="row count"):
        compaction.compact(fragmented)
    compaction.finish_compactions(fragmented)
    assert list_data_files(fragmented.path) == original_files


def test_migration_quarantines_unparseable_text_and_is_idempotent(
    spark, awkward_dir, lake, tmp_path
):
    text_bronze_df = read_table(spark, awkward_dir, "bronze_rows")
    quarantine = migration.list_quarantine_layer(spark, str(tmp_path / "unreadable"))
    deduplicated_rows = brute_force.first_row_per_key(
        read_table_rows(awkward_dir, "bronze_rows"), migration.ROW_KEY
    )
    expected_quarantined = []
    for row in map(brute_force.restored, deduplicated_rows):
        unparsed_fields = {
            f"{name}_text": (
                row[name]
                if brute_force.parse_literal_dicts(row[name]) is None
                else None
            )
            for name in migration.LIST_ELEMENT_SCHEMAS
        }
        if set(unparsed_fields.values()) != {None}:
            expected_quarantined.append(row | unparsed_fields)

    run_counts = [
        migration.migrate_text_bronze(text_bronze_df, lake.bronze, quarantine)
        for _ in range(2)
    ]

    assert run_counts == [(len(deduplicated_rows), len(expected_quarantined)), (0, 0)]
    assert_same_rows(quarantine.read(), expected_quarantined)


def test_key_repair_accounts_for_every_row_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    news_df = read_table(spark, awkward_dir, "news_data")
    with pytest.raises(ValueError, match="not a primary key"):
        check_primary_key(news_df)

    repaired_df = repair_keys(news_df, f"{tmp_path}/kept", f"{tmp_path}/dropped").drop(
        "copies"
    )
    rerun_df = repair_keys(repaired_df, f"{tmp_path}/again", f"{tmp_path}/none")

    dropped_rows = collect_rows(spark.read.parquet(f"{tmp_path}/dropped"))
    keyed_df = news_df.withColumn(
        "unique_id", F.nvl("unique_id", article_key(news_df.title, news_df.source))
    )
    assert_same_rows(
        keyed_df,
        collect_rows(repaired_df)
        + [row for row in dropped_rows for _ in range(row["copies"])],
    )
    assert_same_rows(repaired_df, rerun_df)
    assert spark.read.parquet(f"{tmp_path}/none").isEmpty()


def test_upsert_returns_change_counts_and_ignores_stale_content(spark, tmp_path):
    articles = upsert.article_table(spark, str(tmp_path / "articles"))

    def upsert_poll(*titles, hours, **fields):
        entries_df = create_poll_df(
            spark, *titles, fetched_at=MORNING + timedelta(hours=hours), **fields
        )
        return upsert.upsert_articles(
            upsert.get_latest_from_entries(entries_df), articles
        )

    assert upsert_poll("a", hours=1, summary="first") == (1, 0)
    assert upsert_poll("a", "b", hours=2, summary=None) == (1, 1)
    assert upsert_poll("a", "b", hours=2, summary="same time") == (0, 0)
    assert upsert_poll("a", hours=0, summary="late") == (0, 1)
    stored_row = collect_rows(articles.read().filter("title = 'a'"))[0]
    assert (stored_row["summary"], stored_row["first_seen"]) == (None, MORNING)
    assert len(articles.commits()) == 3


def test_preview_runs_user_query_and_rejects_writes(spark, tmp_path):
    entries_df = create_poll_df(spark, "a", "{b}")
    news_df = create_df(spark, NEWS_DATA, [])
    statement = "SELECT title FROM batch ANTI JOIN news_data USING (unique_id) WHERE title = '{b}';"
    assert collect_column(
        preview(entries_df.union(entries_df), news_df, statement), "title"
    ) == ["{b}"]
    assert not spark.catalog.tableExists("batch")
    with pytest.raises(ParseException):
        preview(
            entries_df,
            news_df,
            f"INSERT OVERWRITE DIRECTORY '{tmp_path}/x' USING json TABLE batch",
        )
