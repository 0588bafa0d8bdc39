"""Tests for tokenization and best-two-fit bin packing against reference implementations."""

import math
import zlib
from collections import defaultdict
from itertools import accumulate, combinations
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedlake.llm import queries, tokens
from feedlake.llm.packing import assemble_sequences, best_two_fit, pack_chunks
from tests.llm.corpus import (
    generate_edge_case_rows,
    documents,
    with_duplicate_and_null_ids,
)
from tests.support import assert_same_rows, collect_rows, read_table_rows


def reference_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = sorted(range(len(token_ids), 0, -capacity))
        for index, (start, end) in enumerate(zip([0, *ends], ends)):
            metadata = {
                "doc_id": doc_id,
                "piece": index,
                "start": start,
                "length": end - start,
            }
            yield metadata | {"ids": np.array(token_ids[start:end], "<u4").tobytes()}


def reference_best_two_fit(lengths, capacity):
    pending, bins = sorted(lengths, reverse=True), []
    while pending:
        current_bin, remaining = [], []
        for length in pending:
            (
                current_bin if sum(current_bin) + length <= capacity else remaining
            ).append(length)
        free_space = capacity - sum(current_bin[:-1])
        pairs = combinations(
            [length for length in remaining if 6 * length >= capacity], 2
        )
        candidates = [
            pair for pair in pairs if current_bin[-1] < sum(pair) <= free_space
        ]
        if len(current_bin) > 1 and candidates:
            remaining.append(current_bin.pop())
            for length in max(candidates, key=lambda pair: (sum(pair), pair[1])):
                current_bin.append(remaining.pop(remaining.index(length)))
        bins.append(current_bin)
        pending = sorted(remaining, reverse=True)
    return bins


def collect_validated_sequences(packed_chunks, capacity):
    """Group chunks by sequence in offset order, asserting they are contiguous and fit capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(
        packed_chunks, key=lambda chunk: (chunk["offset"], chunk["length"])
    ):
        sequences[chunk.pop("sequence_id")].append(chunk)
    for chunks in sequences.values():
        *offsets, total = accumulate((chunk["length"] for chunk in chunks), initial=0)
        assert [
            chunk.pop("offset") for chunk in chunks
        ] == offsets and total <= capacity
    return sequences


def pack_lengths(lengths, capacity):
    sequence_ids, offsets = best_two_fit(np.array(lengths, int), capacity)
    columns = ("length", "sequence_id", "offset")
    packed = [
        dict(zip(columns, values)) for values in zip(lengths, sequence_ids, offsets)
    ]
    return sorted(
        [c["length"] for c in chunks]
        for chunks in collect_validated_sequences(packed, capacity).values()
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 24) | st.integers(4, 9), max_size=40))
@example([5, 7, 7, 7, 7, 8, 10, 10])
def test_best_two_fit_matches_reference(lengths):
    assert pack_lengths(lengths, 24) == sorted(reference_best_two_fit(lengths, 24))


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert pack_lengths([40, 40, 30, 30, 30, 30], 100) == [[40, 30, 30]] * 2


def test_edge_case_documents_round_trip_through_packing(spark, monkeypatch):
    monkeypatch.setattr(tokens, "BATCH_BYTES", 5000)
    monkeypatch.setattr(tokens, "CACHED_WORDS", 1000)
    rng = Random(4)
    fragments = [
        *" \n\t\u00a0\u2003\u3000\x85\x1c'sé中1.",
        " ",
        "\n\n",
        "'re",
        "<|endoftext|>",
    ]
    rows = with_duplicate_and_null_ids(generate_edge_case_rows())
    rows += [(n, "".join(rng.choices(fragments, k=n % 40))) for n in range(1000, 1400)]
    chunks_df = tokens.tokenize_into_chunks(
        documents(spark, rows), queries.default_tokenizer_path(), 64
    )

    packed_df = pack_chunks(chunks_df, capacity=64, pool_size=200)

    sequences = collect_validated_sequences(collect_rows(packed_df), 64)
    assert_same_rows(sum(sequences.values(), []), list(reference_pieces(rows, 64)))
    assembled = {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(assemble_sequences(packed_df))
    }
    assert assembled == {
        n: b"".join(c["ids"] for c in chunks) for n, chunks in sequences.items()
    }


def test_handles_null_lengths_and_conflicting_columns_and_rejects_oversized_chunks(
    spark,
):
    schema = "length int, own string, offset string, sequence_id string, pool string"
    chunks_df = spark.createDataFrame(
        [(length, *"abcd") for length in (None, 3, 1)], schema
    )
    packed_rows = pack_chunks(chunks_df, capacity=4).collect()
    assert {(row.length, row.offset, row.own) for row in packed_rows} == {
        (None, 0, "a"),
        (3, 0, "a"),
        (1, 3, "a"),
    }
    assert len({row.sequence_id for row in packed_rows}) == 1
    with pytest.raises(ValueError, match="fits no sequence"):
        pack_chunks(chunks_df, capacity=2)


def test_handles_empty_input_and_rejects_non_byte_level_tokenizer(spark):
    tokenizer_path = Path(queries.default_tokenizer_path())
    assert (
        pack_chunks(
            tokens.tokenize_into_chunks(documents(spark, []), tokenizer_path)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="byte-level"):
        tokens.tokenize_into_chunks(
            documents(spark, []), tokenizer_path.with_name("word_bpe_49k.json")
        )


def test_query_packs_all_chunks_close_to_lower_bound(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = list(reference_pieces(rows, 1024))
    for chunk in expected:
        chunk["ids_crc32"] = zlib.crc32(chunk.pop("ids"))
    sequences = collect_validated_sequences(
        collect_rows(queries.packed_sequences(spark, sample_dir)), 1024
    )
    assert_same_rows(sum(sequences.values(), []), expected)
    assert len(sequences) <= 1.02 * math.ceil(
        sum(chunk["length"] for chunk in expected) / 1024
    )
