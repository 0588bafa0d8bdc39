"""Tests for column expressions."""

from datetime import date, datetime

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlake.functions import dates
from feedlake.functions.json_fields import leaf_paths
from feedlake.functions.keys import with_article_key
from feedlake.functions.tags import terms_of_literal
from feedlake.functions.text import analysis_text
from feedlake.schemas import STRING, TAG, TIMESTAMP, build_schema
from tests import brute_force
from tests.awkward_tables import PUBLISHED
from tests.support import collect_column, create_df, utc


def apply(spark, column_fn, values, data_type=STRING):
    df = create_df(
        spark, build_schema(value=data_type), [{"value": value} for value in values]
    )
    return collect_column(
        df.select(column_fn(F.col("value")).alias("result")), "result"
    )


def test_article_key_hashes_title_and_source_without_normalising(spark):
    expected_prefixes = {
        ("Markets rally", "alpha"): "ccaa6f1adff16795",
        ("Markets rally", "beta"): "ff380f417b863766",
        ("markets rally", "alpha"): "126c02cdc88ab942",
        ("₹ बजट", "alpha"): "eed9e8834a9338bb",
        ("ab", "c"): "ba7816bf8f01cfea",
        ("a", "bc"): "ba7816bf8f01cfea",
        (None, "alpha"): brute_force.article_key("nan", "alpha")[:16],
    }
    rows = [{"title": title, "source": source} for title, source in expected_prefixes]
    keys = collect_column(
        with_article_key(create_df(spark, build_schema("title", "source"), rows)),
        "unique_id",
    )
    assert [key[:16] for key in keys] == list(expected_prefixes.values())


def test_publication_time_parses_rfc_822_and_iso_8601(spark):
    expected = {
        "Mon, 15 Jan 2024 10:00:00 +0530": utc(2024, 1, 15, 4, 30),
        "Friday, 15 Jan 24 10:00 IST": utc(2024, 1, 15, 4, 30),
        "5 Jan 2024 10:00:00 -05:30": utc(2024, 1, 5, 15, 30),
        "15 Jan 2024 10:00:00": utc(2024, 1, 15, 4, 30),
        "Mon, 01 Jan 0001 12:00:00 GMT": utc(1, 1, 1, 12),
        "2024-01-15T04:30:00.123Z": utc(2024, 1, 15, 4, 30, 0, 123000),
        "2024-01-15": utc(2024, 1, 14, 18, 30),
        "Wed, 31 Feb 2024 10:00:00 GMT": None,
        "2024": None,
        "10:00:00": None,
    }
    assert apply(spark, dates.publication_time, expected) == list(expected.values())


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Kolkata", "Pacific/Chatham"])
def test_dates_are_independent_of_session_timezone(spark, session_zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", session_zone)
    timestamps = apply(session, dates.publication_time, PUBLISHED)
    assert timestamps == [
        brute_force.parse_publication_time(text) for text in PUBLISHED
    ]
    local_dates = apply(session, dates.local_date, timestamps, TIMESTAMP)
    assert local_dates == [
        brute_force.local_date(timestamp) for timestamp in timestamps
    ]


def test_naive_timestamps_are_parsed_in_given_timezone(spark):
    texts = ["1 Jul 2024 12:00", "2024-01-01 12:00:00", "1 Jul 2024 12:00 GMT"]
    timestamps = apply(
        spark, lambda text: dates.publication_time(text, "Europe/Berlin"), texts
    )
    assert timestamps == [utc(2024, 7, 1, 10), utc(2024, 1, 1, 11), utc(2024, 7, 1, 12)]


def test_local_date_rolls_over_at_1830_utc():
    assert dates.date_in_zone(utc(2024, 1, 15, 18, 29, 59)) == date(2024, 1, 15)
    assert dates.date_in_zone(utc(2024, 1, 15, 18, 30)) == date(2024, 1, 16)
    assert dates.date_in_zone(datetime(2024, 1, 15, 23)) == date(2024, 1, 15)


def test_analysis_text_falls_back_to_title_only_for_null_empty_or_link_summaries(spark):
    unusable_summaries = [None, "", '<a href="x">more</a>', "href"]
    usable_summaries = ["Shares rose", " ", '<A HREF="x">', "<p>text</p>"]
    actual = apply(
        spark,
        lambda summary: analysis_text(summary, F.lit("title")),
        unusable_summaries + usable_summaries,
    )
    assert actual == ["title"] * len(unusable_summaries) + usable_summaries


TAG_VALUES = (
    st.none() | st.text() | st.sampled_from(["None", "it's", "'a': None}, {", "\\"])
)
TAG_LISTS = st.lists(
    st.fixed_dictionaries(dict.fromkeys(TAG.names, TAG_VALUES)), max_size=4
)


def test_long_literals_are_parsed_without_truncation(spark):
    terms = [f"term {i}" for i in range(20_000)]
    literal = repr([{"term": term, "scheme": None} for term in terms])
    assert apply(spark, terms_of_literal, [literal, literal[:-1]]) == [terms, None]


def test_literals_are_never_executed(spark, tmp_path):
    marker_file = tmp_path / "trace"
    # Synthetic code injection payload that creates the marker file if evaluated.
    payload = f"[{{'term': open({str(marker_file)!r}, 'w').name}}]"
    assert apply(spark, terms_of_literal, [payload]) == [None]
    assert not marker_file.exists()


def test_json_leaf_paths_are_found_at_any_depth(spark):
    nested_json = '{"a": ' * 300 + "1" + "}" * 300
    json_strings = [
        nested_json,
        '{"list": [{"x": 1}], "none": null, "empty": {}}',
        "[1]",
        None,
    ]
    assert apply(spark, leaf_paths, json_strings) == [
        [".".join("a" * 300)],
        ["list"],
        [],
        [],
    ]
