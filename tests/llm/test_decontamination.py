"""Tests for the FM-index and benchmark overlap detection against a brute-force reference."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlake.llm import arrays, queries
from feedlake.llm.decontamination import (
    remove_spans,
    drop_contaminated,
    compute_overlaps,
)
from feedlake.llm.suffixes import FMIndex, build_suffix_array
from tests.llm.corpus import (
    generate_edge_case_rows,
    documents,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    physical_plan,
    collect_rows,
    read_table_rows,
)


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def expected_overlaps(rows, items):
    def tokenize(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    ngram_index = {}
    for item_id, text in items:
        for start in range(max(1, len(tokenize(text)) - 12) if tokenize(text) else 0):
            ngram_index.setdefault(tokenize(text)[start : start + 13], set()).add(
                item_id
            )
    for doc_id, text in rows:
        tokens = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(tokens) - length + 1):
                if ids := ngram_index.get(tokens[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield {
            "doc_id": doc_id,
            "n_words": len(tokens),
            "n_hit": len(matched_positions),
            "spans": sorted(matched_positions),
            "item_ids": sorted(map(str, matched_ids - {None})),
            "contaminated": bool(matched_positions)
            and 20 * len(matched_positions) >= len(tokens),
        }


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 5), max_size=150),
    st.lists(st.lists(st.integers(1, 5), min_size=1, max_size=3), max_size=5),
)
def test_fm_index_locates_all_occurrences(text, patterns):
    symbols = np.array([*text, 0])
    assert build_suffix_array(symbols)[0].tolist() == sorted(
        range(len(symbols)), key=lambda i: text[i:]
    )
    index = FMIndex(symbols, sample_rate=4)
    lengths = np.array(list(map(len, patterns)), int)
    pattern_symbols = np.array(
        [symbol if symbol in text else -1 for symbol in sum(patterns, [])], int
    )
    rows, counts = index.search(
        pattern_symbols, arrays.lengths_to_offsets(lengths)[:-1], lengths
    )
    for pattern, row, count in zip(patterns, rows, counts):
        expected = [
            pos for pos in range(len(text)) if text[pos : pos + len(pattern)] == pattern
        ]
        assert sorted(index.locate(np.arange(row, row + count))) == expected


@pytest.mark.parametrize("block_bytes", [2**23, 900])
def test_overlaps_match_brute_force_with_single_or_multiple_blocks(spark, block_bytes):
    rows = with_duplicate_and_null_ids(generate_edge_case_rows())
    long_docs = [text.split() for _, text in rows if text and len(text.split()) > 70]
    items = [
        (n, ", ".join(words[n : n + 11 + n]).upper())
        for n, words in enumerate(long_docs[:12])
    ]
    items += [
        (3, "one"),
        (None, "b a b"),
        (20, None),
        (21, "?!"),
        (22, "É ß"),
        (23, "la " * 14),
    ]
    items += [(100, items[5][1]), items[6], (24, "one one")]

    overlaps_df = compute_overlaps(
        documents(spark, rows), benchmark(spark, items), block_bytes=block_bytes
    )

    actual = collect_rows(overlaps_df)
    for row in actual:
        assert all(
            a["end"] < b["start"] for a, b in zip(row["spans"], row["spans"][1:])
        )
        row["spans"] = [
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        ]
    assert_same_rows(actual, list(expected_overlaps(rows, items)))


def test_drops_contaminated_documents_or_removes_matched_spans(spark):
    docs_df = documents(
        spark, [(1, "Key. " + "x " * 19), (2, "x, key: " + "x " * 19), (None, None)]
    )
    overlaps_df = compute_overlaps(docs_df, benchmark(spark, [(1, "key")]))
    clean_df = drop_contaminated(docs_df, overlaps_df)
    assert clean_df.columns == docs_df.columns
    assert set(collect_column(clean_df, "doc_id")) == {2, None}
    redacted_df = remove_spans(
        docs_df.join(overlaps_df.select("doc_id", "spans"), "doc_id", "left")
    )
    assert set(collect_column(redacted_df, "text")) == {
        "x " * 19,
        "x, " + "x " * 19,
        None,
    }


def test_handles_empty_inputs(spark):
    assert (
        compute_overlaps(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    (row,) = compute_overlaps(
        documents(spark, [(1, "a")]), benchmark(spark, [])
    ).collect()
    assert row == (1, 1, 0, [], [], False)


def test_query_matches_brute_force_without_shuffle(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(sample_dir, "benchmark")
    ]
    expected = list(expected_overlaps(rows, items))
    for row in expected:
        ids, _ = row.pop("item_ids"), row.pop("spans")
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        row.update(n_items=len(ids), items_sha256=digest)
    result_df = queries.benchmark_overlaps(spark, sample_dir)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(result_df, expected)
    assert "Exchange" not in physical_plan(result_df)
