"""Tests that the Gibbs sampler matches its exact posterior and model probabilities are valid."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from feedlake.llm import arrays, exchange, queries
from feedlake.llm.pitman_yor import score_documents
from feedlake.llm.seating import Priors, Seating
from tests.llm.corpus import (
    generate_edge_case_rows,
    documents,
    with_duplicate_and_null_ids,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def corpus(spark, rows, held_out):
    return documents(spark, rows, held_out=pa.array(held_out, pa.bool_()))


def expected_tables(customers, priors, parent_prob):
    """Compute the exact expected table count of a single-dish Chinese restaurant process."""
    probs = np.eye(customers + 1)[1]
    table_counts = np.arange(customers + 1)
    for seated in range(1, customers):
        new_table_weights = np.roll(
            probs * priors.new_table(table_counts, parent_prob), 1
        )
        probs = probs * (seated - priors.discount * table_counts) + new_table_weights
        probs /= probs.sum()
    return probs @ table_counts


@pytest.mark.parametrize(("customers", "copies"), [(2, 4000), (9, 2000), (200, 100)])
def test_gibbs_samples_match_exact_posterior(customers, copies):
    priors = Priors(discount=0.6, strength=3)
    rng = np.random.default_rng(0)
    ones = np.ones(copies, np.int64)
    # Each copy is a separate restaurant. Very large parent counts pin the parent probability at 0.5.
    parent = {
        "word_tables": np.array([10**12]),
        "all_tables": 2 * 10**12,
        "all_words": 2,
    }
    seating = Seating(
        np.arange(copies), 0 * ones, ones, customers * ones, ones.copy(), **parent
    )
    # Starting from a single table, the chain needs about one sweep per customer to converge.
    means, burn_in = [], 40 + customers
    for _ in range(2 * burn_in):
        seating.sweep(priors, rng)
        means.append(seating.tables.mean())

    expected = expected_tables(customers, priors, 0.5)
    assert np.mean(means[burn_in:]) == pytest.approx(expected, rel=0.04)
    assert (
        arrays.row_sums(seating.sizes, arrays.lengths_to_offsets(seating.tables))
        == customers
    ).all()
    assert (seating.context_tables == seating.tables).all()


def test_counts_and_base_scores_match_reference_on_edge_cases(spark):
    rows = with_duplicate_and_null_ids(generate_edge_case_rows())
    held_out = [[False, False, True, None][i % 4] for i in range(len(rows))]
    tokenized = [[*map(bytes.lower, split_words(text)), None] for _, text in rows]
    counts = Counter(
        t for tokens, flag in zip(tokenized, held_out) if flag is False for t in tokens
    )
    normalizer = counts.total() + len(counts) + 1
    expected = [
        {
            "doc_id": doc_id,
            "held_out": flag is not False,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": counts.total(),
            "base_score": sum(
                math.log10((counts[token] + 1) / normalizer) for token in tokens
            ),
        }
        for (doc_id, _), tokens, flag in zip(rows, tokenized, held_out)
    ]

    scored = collect_rows(
        score_documents(corpus(spark, rows, held_out), shard_bytes=60_000)
    )

    for row in scored:
        score = row.pop("score")
        perplexity = row.pop("perplexity")
        assert -math.inf < score < 0
        assert math.log10(perplexity) == pytest.approx(-score / row["n_tokens"])
    assert_same_rows(scored, expected)


def test_probabilities_sum_to_one_with_contexts_split_across_relayed_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(exchange, "FAN_OUT", 3)
    rng = Random(1)
    train_texts = [
        " ".join(rng.choices("aaabc", k=rng.randrange(9))) for _ in range(150)
    ]
    words = ["a", "b", "c", "unseen"]
    eval_texts = [
        "",
        *words,
        *(f"{first} {second}" for first in words for second in words),
    ]
    rows = list(enumerate(eval_texts + train_texts))
    docs_df = corpus(spark, rows, [doc_id < len(eval_texts) for doc_id, _ in rows])

    scored = (
        score_documents(docs_df, epochs=1, shard_bytes=2000)
        .select("doc_id", "score")
        .collect()
    )

    # Sum over all possible texts: the empty text plus a geometric series of word transitions.
    probs = 10 ** np.array([score for _, score in sorted(scored)[: len(eval_texts)]])
    one_word_probs = probs[1:5]
    transitions = probs[5:].reshape(4, 4) / one_word_probs[:, None]
    assert probs[0] + (
        one_word_probs @ np.linalg.inv(np.eye(4) - transitions)
    ).sum() == pytest.approx(1, 1e-5)


def test_scores_match_closed_form_when_seating_is_deterministic(spark):
    priors = Priors(discount=0.5, strength=1, parent_discount=0.25, parent_strength=2)
    docs_df = corpus(spark, [(1, "a b"), (2, "A zzz")], [False, True])
    scores = dict(
        score_documents(docs_df, priors, epochs=1).select("doc_id", "score").collect()
    )
    p_known, p_unseen = 0.75 / 5, 2.75 / 5
    p_seen_bigram = (0.5 + 1.5 * p_known) / 2
    assert 10 ** scores[1] == pytest.approx(p_seen_bigram**3, 1e-5)
    assert 10 ** scores[2] == pytest.approx(
        p_seen_bigram * (1.5 * p_unseen / 2) * p_known, 1e-5
    )


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = score_documents(corpus(spark, [(1, "a")], [True]), epochs=1).collect()
    assert row == (1, True, 2, 0, 0, 0, 0, 1)
    assert score_documents(corpus(spark, [], []), epochs=1).collect() == []


def test_outperforms_unigram_baseline_on_held_out_text(spark, sample_dir):
    held_out_rows = collect_rows(
        queries.language_model_scores(spark, sample_dir).filter("held_out")
    )
    log_prob_gain = sum(row["score"] - row["base_score"] for row in held_out_rows)
    assert 10 ** (log_prob_gain / sum(row["n_tokens"] for row in held_out_rows)) > 2
