"""Tests for rank-order language identification, using synthetic sentences."""

from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest

from feedlake.llm import queries
from feedlake.llm.language import identify_language, train_language_profiles
from tests.llm.corpus import (
    generate_edge_case_rows,
    documents,
    with_duplicate_and_null_ids,
)
from tests.support import assert_same_rows, physical_plan, collect_rows, read_table_rows

EXAMPLES = [
    ("en", "The weather in the north was rather fine this morning."),
    ("de", "Das Wetter über dem Norden war heute früh ziemlich schön."),
    ("ru", "Погода на севере сегодня утром была довольно хорошей."),
    ("hi", "आज सुबह उत्तर में मौसम काफ़ी अच्छा था।"),
    ("twin", "The weather in the north was rather fine this morning."),
    (None, "zzz zzz"),
    ("blank", "12 !"),
    ("en", None),
]


def rank_ngrams(texts, profile_size):
    counts = Counter()
    for is_word, letters in groupby(" ".join(texts).lower(), str.isalpha):
        word = f" {''.join(letters)} " if is_word else ""
        counts.update(
            word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1)
        )
    del counts[" "]
    ordered = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))
    return {ngram: rank for rank, ngram in enumerate(ordered[:profile_size])}


def labelled_documents(spark, examples):
    rows = [(None, text) for _, text in examples]
    return documents(
        spark, rows, lang=pa.array([lang for lang, _ in examples], pa.string())
    )


def test_predictions_match_reference_out_of_place_distance(spark):
    examples = EXAMPLES[:3] + EXAMPLES[4:5] + [("code", "w x w la")]
    size = 40
    profiles = {lang: rank_ngrams([text], size) for lang, text in examples}
    rows = with_duplicate_and_null_ids(generate_edge_case_rows()) + [
        (0, text) for _, text in examples
    ]
    expected = []
    for doc_id, text in rows:
        ranks = rank_ngrams([text or ""], size)
        distance, lang = min(
            (
                sum(
                    abs(profile[g] - r) if g in profile else size
                    for g, r in ranks.items()
                ),
                lang,
            )
            for lang, profile in profiles.items()
        )
        score = 1 - distance / size / len(ranks) if ranks else 0.0
        expected.append(
            {"doc_id": doc_id, "lang_pred": lang if ranks else "und", "score": score}
        )

    model = train_language_profiles(labelled_documents(spark, examples), size)
    result_df = identify_language(documents(spark, rows), model)

    assert_same_rows(result_df.select(*expected[0]), expected)
    assert result_df.columns.count("score") == 1


def test_handles_non_latin_scripts_ties_and_texts_without_letters(spark):
    model = train_language_profiles(labelled_documents(spark, EXAMPLES))
    texts = ["THE NORTH", "früh", "утром", "मौसम अच्छा", "12 😀 \u0301", "", None]
    result_df = identify_language(
        documents(spark, list(enumerate(texts))), model
    ).orderBy("doc_id")
    assert set(model.profiles) == {"en", "de", "ru", "hi", "twin"}
    assert [row.lang_pred for row in result_df.collect()] == [
        "en",
        "de",
        "ru",
        "hi",
        *["und"] * 3,
    ]


def test_handles_empty_training_set_and_empty_input(spark):
    model = train_language_profiles(labelled_documents(spark, []))
    (row,) = identify_language(documents(spark, [(1, "text")]), model).collect()
    assert (row.lang_pred, row.score) == ("und", 0)
    assert identify_language(documents(spark, []), model).collect() == []


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    result_df = queries.document_languages(spark, sample_dir)
    languages = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    correct = [
        r["lang_pred"] == languages[r["doc_id"]]
        for r in collect_rows(result_df)
        if r["held_out"]
    ]
    assert len(correct) / len(languages) == pytest.approx(0.25, abs=0.05)
    assert sum(correct) / len(correct) >= 0.95
    assert "Exchange" not in physical_plan(result_df)
