"""Tests for substring deduplication against a brute-force sliding-window scan."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlake.llm import arrays, queries, queries_sql, substrings
from tests.llm.corpus import (
    generate_edge_case_rows,
    documents,
    with_duplicate_and_null_ids,
    split_words,
)
from tests.support import assert_same_rows, collect_rows, run_duckdb_query


def find_repeated_substrings(texts, window):
    seen, duplicate_masks = set(), []
    for words in texts:
        duplicate_masks.append([])
        for start in range(len(words)):
            ngram = tuple(words[start : start + window])
            duplicate_masks[-1].append(len(ngram) == window and ngram in seen)
            seen.add(ngram)
    return duplicate_masks


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=30), min_size=1), st.integers(1, 6)
)
def test_duplicate_windows_match_reference(texts, window):
    symbols = np.array(sum(texts, []), int)
    offsets = arrays.lengths_to_offsets(list(map(len, texts)))
    actual = substrings.find_duplicate_windows(symbols, offsets, window)
    assert actual.tolist() == sum(find_repeated_substrings(texts, window), [])


def test_finds_duplicate_across_factor_boundary():
    # The third text factorizes as "0 1" + "2 3", so the duplicate "1 2 3" spans both factors.
    symbols = np.array([0, 1, 9, 1, 2, 3, 0, 1, 2, 3])
    offsets = np.array([0, 3, 6, 10])
    assert np.flatnonzero(
        substrings.find_duplicate_windows(symbols, offsets, 3)
    ).tolist() == [7]


@pytest.mark.parametrize(
    ("window", "crowd", "shard_bytes", "block_bytes"),
    [(20, 4096, 10**7, 2**20), (20, 4096, 9000, 2000), (7, 3, 9000, 2000)],
)
def test_deduplication_is_exact_regardless_of_partitioning(
    spark, monkeypatch, window, crowd, shard_bytes, block_bytes
):
    monkeypatch.setattr(substrings, "BLOCK_BYTES", block_bytes)
    rows = sorted(
        with_duplicate_and_null_ids(generate_edge_case_rows()),
        key=lambda row: (row[0] is None, row[0] or 0),
    )
    texts = [split_words(text) for _, text in rows]
    expected = []
    for (doc_id, text), words, mask in zip(
        rows, texts, find_repeated_substrings(texts, window)
    ):
        removed_indices = [
            i for i in range(len(words)) if any(mask[max(0, i - window + 1) : i + 1])
        ]
        remaining_words = (
            None
            if text is None
            else np.delete(np.array(words, object), removed_indices).tolist()
        )
        counts = {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_removed": len(removed_indices),
        }
        expected.append(counts | {"spans": removed_indices, "text": remaining_words})

    result_df = substrings.find_duplicate_substrings(
        documents(spark, rows), window, crowd, shard_bytes
    )

    actual = collect_rows(result_df.drop("others"))
    for row in actual:
        row["spans"] = [
            i for span in row["spans"] for i in range(span["start"], span["end"])
        ]
        row["text"] = None if row["text"] is None else split_words(row["text"])
    assert_same_rows(actual, expected)


def test_deduplication_preserves_columns_and_whitespace_and_drops_emptied_documents(
    spark,
):
    docs_df = documents(
        spark, [(1, "a b\nc"), (2, " x\ta  b c\ny\n"), (3, "a b c"), (4, None)]
    )
    deduped_df = substrings.remove_duplicate_substrings(docs_df, window=3)
    assert deduped_df.dtypes == docs_df.dtypes
    assert {
        (row.doc_id, row.text, row["a.b"], row.others) for row in deduped_df.collect()
    } == {
        (1, "a b\nc", "extra", "extra"),
        (2, " x\ty\n", "extra", "extra"),
        (4, None, "extra", "extra"),
    }


def test_empty_input_produces_no_rows(spark):
    assert substrings.remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    documents(spark, generate_edge_case_rows()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for data_dir in (sample_dir, str(tmp_path)):
        expected = run_duckdb_query(queries_sql.REPEATED_PASSAGES, data_dir)
        assert_same_rows(queries.repeated_passages(spark, data_dir), expected)
