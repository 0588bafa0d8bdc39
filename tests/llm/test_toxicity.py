"""Tests for the subword toxicity classifier. The insults and surrounding text are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from feedlake.llm import queries, toxicity
from tests.llm.corpus import (
    generate_edge_case_rows,
    documents,
    random_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tests.support import collect_column, physical_plan, collect_rows, read_table_rows


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


def create_labelled_examples(spark):
    rng = Random(2)
    rows = [
        (
            n,
            f"{random_text(rng, 30)} {rng.choice(['blockhead', 'nincompoop']) * (n % 5 == 0)}",
        )
        for n in range(400)
    ]
    edge_case_rows = [(400, None), (401, ""), (None, "text"), rows[0]]
    label_rows = [(n, int(n % 5 == 0)) for n in range(1, 400)]
    label_rows += [(400, 0), (401, 0), (0, None), (None, 1), (7, 0), (8, 3)]
    return documents(spark, rows + edge_case_rows), labels(spark, label_rows)


@pytest.fixture(scope="module")
def model(spark):
    return toxicity.train_toxicity_model(*create_labelled_examples(spark))


def test_bags_contain_subword_ngrams_and_spread_is_transpose_of_average():
    bags = toxicity.SubwordBags.of(pa.array(["Öl, öl a", None, "word"]))
    assert bags.sizes.tolist() == [4 + 4 + 2, 1, 11]
    rng = np.random.default_rng(0)
    n_buckets = 1 << toxicity.BUCKET_BITS
    per_bucket = rng.normal(size=n_buckets)
    per_text = rng.normal(size=3)
    assert bags.average(per_bucket) @ per_text == pytest.approx(
        bags.spread(per_text, n_buckets) @ per_bucket
    )


def test_detects_unseen_misspellings_regardless_of_position(spark, model):
    filler = random_text(Random(9), 20)
    texts = [
        f"{filler} BLOCKHED",
        f"n1ncompoop! {filler}",
        filler,
        f"{filler} flower",
        None,
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    scored_df = toxicity.score_toxicity(docs_df, model).orderBy("doc_id")
    assert collect_column(scored_df, "predicted") == [1, 1, 0, 0, 0]
    clean_df = toxicity.drop_toxic(docs_df, model)
    assert (clean_df.columns, sorted(collect_column(clean_df, "doc_id"))) == (
        docs_df.columns,
        [2, 3, 4],
    )


def test_non_toxic_words_do_not_mask_an_insult(spark):
    rng = Random(4)
    targets = (np.arange(200) % 5 == 0).astype(int)
    texts = [
        f"{random_text(rng, 30)} {'blockhead' if label else 'kindly'}"
        for label in targets
    ]
    model = toxicity.fit(pa.array(texts), targets, targets.mean())
    docs_df = documents(spark, [(1, "blockhead" + " kindly" * 10), (2, "kindly " * 10)])
    assert collect_column(toxicity.drop_toxic(docs_df, model), "doc_id") == [2]


def test_scores_edge_case_texts_consistently_without_truncation(spark, model):
    long_text = random_text(Random(3), 50_000)
    rows = with_duplicate_and_null_ids(generate_edge_case_rows()) + [
        (1, long_text),
        (2, long_text + " blockhead" * 2000),
    ]
    scored = collect_rows(toxicity.score_toxicity(documents(spark, rows), model))
    score_by_text = {row["text"]: row["score"] for row in scored}
    assert len(scored) == len(rows)
    assert all(0 <= row["score"] == score_by_text[row["text"]] <= 1 for row in scored)
    assert score_by_text[None] == score_by_text[""] < 0.3
    assert score_by_text[long_text] < 0.3 < score_by_text[rows[-1][1]]


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit", lambda texts, targets, *_: (texts.to_pylist(), targets)
    )
    texts, targets = toxicity.train_toxicity_model(
        *create_labelled_examples(spark), max_rows=20
    )
    assert (len(texts), targets.sum()) == (20, 10)
    texts, targets = toxicity.train_toxicity_model(
        *create_labelled_examples(spark), max_bytes=2000
    )
    assert 1500 < sum(len(text or "") for text in texts) <= 2000


@pytest.mark.parametrize(
    ("marks", "predicted"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)]
)
def test_falls_back_to_class_prior_when_a_class_is_missing(spark, marks, predicted):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    model = toxicity.train_toxicity_model(docs_df, labels(spark, marks))
    assert (
        collect_column(toxicity.score_toxicity(docs_df, model), "predicted")
        == [predicted] * 2
    )
    assert toxicity.drop_toxic(documents(spark, []), model).collect() == []


def test_predicts_held_out_labels(spark, large_sample_dir):
    result_df = queries.toxicity_scores(spark, large_sample_dir)
    predictions = {
        row["doc_id"]: row["predicted"]
        for row in collect_rows(result_df)
        if row["held_out"]
    }
    label_rows = [
        row
        for row in read_table_rows(large_sample_dir, "labels")
        if row["doc_id"] in predictions
    ]
    clean_preds, toxic_preds = (
        [predictions[r["doc_id"]] for r in label_rows if r["toxic"] == n]
        for n in (0, 1)
    )
    assert np.mean(toxic_preds) >= 0.9
    assert np.mean(clean_preds) <= 0.01
    assert physical_plan(result_df).count("ArrowEvalPython") == 1
