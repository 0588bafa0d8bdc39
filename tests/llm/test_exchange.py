"""Tests for tokenization, sorting and message exchange between shards."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlake.llm import arrays, exchange
from feedlake.llm.words import TokenizedTexts, text_batches
from tests.llm.corpus import generate_edge_case_rows, documents, split_words
from tests.support import physical_plan

TEXTS = st.lists(st.none() | st.text("ab \n\x00é\u00a0", max_size=40), max_size=6)
LONGS = st.integers(-(2**63), 2**63 - 1)
property_settings = settings(deadline=None, database=None)


@property_settings
@given(TEXTS)
def test_tokenizer_splits_on_ascii_whitespace_and_hashes_word_bytes(texts):
    words = TokenizedTexts.of(pa.array(["ahead", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.spellings().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(words.hashes()))
        == len(set(zip(words.hashes(), expected)))
        == len(set(expected))
    )


@property_settings
@given(TEXTS, st.randoms())
def test_cut_removes_only_masked_words(texts, rng):
    column = pa.array(texts, pa.string())
    masks = [[rng.random() < 0.5 for _ in split_words(text)] for text in texts]
    results = (
        TokenizedTexts.of(column)
        .cut(column, np.array(sum(masks, []), bool))
        .to_pylist()
    )
    for text, mask, result in zip(texts, masks, results, strict=True):
        assert split_words(result) == [
            word for word, removed in zip(split_words(text), mask) if not removed
        ]
        assert any(mask) or result == text


def test_batches_respect_size_limits_without_splitting_texts():
    texts = pa.array(["abc", "de", "too long for one", None, "", "f"])
    assert [
        texts[batch].to_pylist() for batch in text_batches(texts, 6, max_rows=2)
    ] == [
        ["abc", "de"],
        ["too long for one"],
        [None, ""],
        ["f"],
    ]


@property_settings
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 2**64 - 1) | st.just(7))))
def test_argsort_rows_is_stable(rows):
    columns = np.array(rows, np.uint64).reshape(-1, 2).T
    assert arrays.argsort_rows(*columns).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


@property_settings
@given(st.lists(st.tuples(st.integers(0, 3), LONGS, LONGS)))
def test_message_round_trip_preserves_record_order_per_shard(records):
    shard_exchange = exchange.ShardExchange(4)
    packed = shard_exchange.pack(*np.array(records, np.int64).reshape(-1, 3).T, 9)
    messages = pa.concat_tables([packed, shard_exchange.seal(2, b"note")])
    for shard in range(4):
        shard_messages = messages.filter(messages["shard"].to_numpy() == shard)
        expected = [
            [*values, 9] for target_shard, *values in records if target_shard == shard
        ]
        assert exchange.unpack_messages(shard_messages, 3).T.tolist() == expected
        assert exchange.extract_blobs(shard_messages) == [b"note"] * (shard == 2)


def test_global_key_counts_are_correct_with_relays_and_reuse_document_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(exchange, "FAN_OUT", 3)
    rows = generate_edge_case_rows()
    shards = exchange.ShardedDataFrame.deal(
        documents(spark, rows)["doc_id", "text"], "text", 20_000
    )
    key_bits = shards.key_bits

    def compute_keys(shard):
        return arrays.mix64(TokenizedTexts.of(shard["text"]).hashes()) >> (
            64 - key_bits
        )

    def lookup_counts(_, shard, responses):
        keys = compute_keys(shard)
        return pa.table(
            {
                "key": keys.view(np.int64),
                "n": exchange.get_global_key_counts(responses, keys),
            }
        )

    counts_df = shards.each_with(
        shards.repeated_keys(compute_keys), lookup_counts, "key long, n long"
    )

    expected = Counter(
        compute_keys(pa.table({"text": [text for _, text in rows]})).tolist()
    )
    assert shards.post.shards > 9
    assert set(map(tuple, counts_df.collect())) == set(expected.items())
    assert "ReusedExchange" in physical_plan(counts_df)
