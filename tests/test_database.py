"""Tests for the JDBC serving table, using the Derby database embedded in Spark's JVM."""

from dataclasses import replace
from datetime import date

import pytest
from feedlake.schemas import GOLD, SERVING, build_schema
from feedlake.sources.database import DatabaseTable, new_scratch_table
from tests.support import collect_column, create_df, utc


@pytest.fixture
def serving(spark):
    return new_scratch_table(spark)


def gold(spark, *keys):
    article = {"pub_date": utc(2024, 1, 15, 18, 30), "transform_date": date(2024, 2, 7)}
    return create_df(
        spark,
        GOLD,
        [article | {"unique_id": key, "title": f"New {key}"} for key in keys],
    )


@pytest.mark.parametrize("connections", [1, 2, 7])
def test_range_partitioned_read_returns_each_row_once(spark, serving, connections):
    keys = [None, "", " ", "0", "4000", "7fff", "8000", "8000 ", "Z", "ffff", "é"]
    serving.restore(
        create_df(
            spark, build_schema("unique_id", "title"), [{"unique_id": k} for k in keys]
        )
    )
    result_df = replace(serving, connections=connections).read()
    assert result_df.rdd.getNumPartitions() == connections
    assert collect_column(result_df.orderBy("unique_id"), "unique_id") == keys


def test_reads_jdbc_settings_from_session_and_omits_password_from_repr(spark):
    session = spark.newSession()
    assert DatabaseTable.from_session(session) is None
    # The JDBC URL and password are dummy test values.
    session.conf.set("spark.feedlake.jdbc.url", "jdbc:postgresql://db.example/news")
    session.conf.set("spark.feedlake.jdbc.password", "made-up")

    table = DatabaseTable.from_session(session, "public.news_data")

    assert table.url == "jdbc:postgresql://db.example/news"
    assert table.properties == {"password": "made-up"}
    assert "made-up" not in repr(table)
    with pytest.raises(ValueError, match="table name"):
        replace(table, name="news; DROP TABLE news")
