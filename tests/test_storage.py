"""Tests for layers, versioned tables, object stores and the shared directory."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from feedlake.functions.dates import DateRange
from feedlake.schemas import DATE, INT, STRING, build_schema
from feedlake.session import cut_lineage, get_shared_dir, spread
from feedlake.sources.layer import SMALL_APPEND_ROWS, Layer
from feedlake.sources.object_store import ObjectStore
from tests.support import (
    assert_same_rows,
    list_data_files,
    create_df,
    collect_rows,
    write_rows,
)

DATED_SCHEMA = build_schema("title", load_date=DATE)
COUNTS_SCHEMA = build_schema("name", count=INT)


@pytest.fixture
def layer(spark, tmp_path):
    return Layer(spark, str(tmp_path / "layer"), DATED_SCHEMA, ("load_date",))


def create_dated_df(spark, *days):
    rows = [{"title": f"day {day}", "load_date": date(2024, 1, day)} for day in days]
    return create_df(spark, DATED_SCHEMA, rows)


def counts(spark, counts_by_name):
    return create_df(
        spark,
        COUNTS_SCHEMA,
        [{"name": name, "count": count} for name, count in counts_by_name.items()],
    )


def test_missing_layer_reads_as_empty_and_empty_append_writes_no_files(spark, layer):
    assert layer.read().dtypes == [("title", "string"), ("load_date", "date")]
    assert layer.append(layer.read()) == 0
    assert layer.read().isEmpty()
    assert not list_data_files(layer.path)


@pytest.mark.parametrize("at_most", [SMALL_APPEND_ROWS, SMALL_APPEND_ROWS + 1])
def test_append_clustered_writes_one_file_per_partition(spark, layer, at_most):
    assert (
        layer.append_clustered(
            create_dated_df(spark, *[1, 2, 3] * 20).repartition(5), at_most
        )
        == 60
    )
    assert len(list_data_files(layer.path)) == 3


def test_date_range_read_prunes_partitions(spark, layer):
    layer.append(create_dated_df(spark, 1, 2, 3))
    # Add a corrupt file outside the date range; any scan that opens it will fail.
    Path(layer.path, "load_date=2024-01-01", "part-broken.parquet").write_text(
        "not Parquet"
    )
    week_df = layer.read(DateRange(date(2024, 1, 2), date(2024, 1, 8)))
    assert_same_rows(week_df, create_dated_df(spark, 2, 3))


def test_with_all_fields_merges_schemas_across_files(layer):
    partition_dir = Path(layer.path, "load_date=2024-01-01")
    write_rows(
        partition_dir / "a.parquet",
        build_schema("author", "title"),
        [{"author": "x", "title": "a"}],
    )
    write_rows(
        partition_dir / "b.parquet",
        build_schema("title", "link"),
        [{"title": "b", "link": "y"}],
    )
    merged_df = (
        layer.with_fields(comments=STRING).with_all_fields().read().drop("load_date")
    )
    assert collect_rows(merged_df.orderBy("title")) == [
        {"title": "a", "comments": None, "author": "x", "link": None},
        {"title": "b", "comments": None, "author": None, "link": "y"},
    ]


def test_files_from_failed_write_are_neither_read_nor_committed(spark, layer):
    layer.append(create_dated_df(spark, 1))
    orphaned_task_dir = Path(layer.path, "_temporary/0/task_202401010000_0001_m_000000")
    shutil.copytree(
        Path(layer.path, "load_date=2024-01-01"),
        orphaned_task_dir / "load_date=2024-01-01",
    )
    assert layer.read().count() == 1

    layer.append(create_dated_df(spark, 2))

    assert_same_rows(layer.read(), create_dated_df(spark, 1, 2))


def test_object_store_scopes_settings_to_bucket_and_hides_secrets():
    # Dummy credentials for testing only.
    store = ObjectStore("http://store.example:9000", "made-up-id", "made-up-secret")
    prefix = "fs.s3a.bucket.news."
    settings = {
        name.removeprefix(prefix): v
        for name, v in store.hadoop_settings("news").items()
    }
    assert settings.pop("aws.credentials.provider").endswith(
        "SimpleAWSCredentialsProvider"
    )
    assert settings == {
        "endpoint": "http://store.example:9000",
        "endpoint.region": "us-east-1",
        "path.style.access": "true",
        "connection.ssl.enabled": "false",
        "access.key": "made-up-id",
        "secret.key": "made-up-secret",
    }
    assert "made-up" not in repr(store)
    with pytest.raises(ValueError, match="both"):
        ObjectStore("store.example", access_key="made-up-id")


def test_shared_dir_is_read_from_session_config_and_required_on_cluster():
    cluster_session = Mock(conf={"spark.checkpoint.dir": "hdfs:///shared/"})
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    assert get_shared_dir(cluster_session) == "hdfs:///shared"
    cluster_session.conf.clear()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_cut_lineage_keeps_size_estimates_bounded_in_iterative_joins(spark):
    df = spark.range(10)
    for _ in range(4):
        df = cut_lineage(df.join(df.select("id"), "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**20


def test_repartitions_only_inputs_with_fewer_partitions_than_cores(spark):
    num_cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=num_cores)
    assert spread(partitioned_df) is partitioned_df
    assert spread(spark.range(100, numPartitions=1)).rdd.getNumPartitions() == num_cores
