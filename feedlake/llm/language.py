"""Language identification using rank-order profiles.

A profile lists the most frequent character n-grams of a text or a language, most frequent first.
A text is assigned the language whose profile is nearest to its own by out-of-place distance (Cavnar
and Trenkle, "N-Gram-Based Text Categorization", 1994).

The n-grams are one to three characters of a lower-cased word padded with a space on each side. Each
is encoded losslessly by bit-packing its code points into one integer.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm import arrays
from feedlake.llm.words import text_batches
from feedlake.operators.ranking import top_k

UNDETERMINED = "und"

# Every letter's code point fits in 18 bits, leaving 10 bits of a 64-bit key for the text index.
LETTER_BITS = 18
GRAM_BITS = 3 * LETTER_BITS
MAX_BATCH_ROWS = 1 << (64 - GRAM_BITS)
BATCH_BYTES = 1 << 18
SPACE = ord(" ")

# Sanity limit: more distinct labels than there are languages means the wrong column was passed.
MAX_LANGUAGES = 8_000


@dataclass(frozen=True)
class LanguageProfiles:
    """Each language's most frequent n-grams, sorted by encoded value, and their zero-based ranks."""

    size: int
    profiles: dict[str, tuple[np.ndarray, np.ndarray]]

    def nearest(self, texts: pa.Array) -> pa.Array:
        """Return ``lang_pred`` and ``score`` for each of at most :data:`MAX_BATCH_ROWS` texts."""
        text_idx, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
        order = arrays.argsort_rows(
            text_idx * (counts.max(initial=0) + 1) + counts.max(initial=0) - counts
        )
        ranks = arrays.concat_ranges(0, np.bincount(text_idx, minlength=len(texts)))
        top_idx = order[ranks < self.size]
        ranks = ranks[ranks < self.size]
        text_idx = text_idx[top_idx]
        top_ngrams = pa.array(ngrams[top_idx]).dictionary_encode()
        distinct_ngrams = top_ngrams.dictionary.to_numpy()
        ngram_idx = top_ngrams.indices.to_numpy()

        max_distance = self.size * np.bincount(text_idx, minlength=len(texts))
        best_distance = max_distance + 1.0
        predictions = np.full(len(texts), UNDETERMINED, object)
        for language, (profile_ngrams, profile_ranks) in sorted(self.profiles.items()):
            language_ranks = arrays.lookup(
                profile_ngrams, profile_ranks, distinct_ngrams, -1
            )[ngram_idx]
            out_of_place = np.where(
                language_ranks < 0, self.size, np.abs(language_ranks - ranks)
            )
            distance = np.bincount(text_idx, out_of_place, len(texts))
            predictions[(distance < best_distance) & (max_distance > 0)] = language
            best_distance = np.minimum(best_distance, distance)
        score = np.maximum(max_distance - best_distance, 0) / np.maximum(
            max_distance, 1
        )
        columns = [pa.array(predictions, pa.string()), score]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def train_language_profiles(
    labelled_documents: DataFrame, profile_size: int = 400
) -> LanguageProfiles:
    """Count the n-grams in ``text`` and keep the ``profile_size`` most frequent per ``lang``.

    Rows with a null ``lang`` or no letters are ignored; duplicate rows are counted each time.
    Frequency ties are broken by encoded value. Only the final profiles are collected to the driver.
    """
    counts = (
        labelled_documents.select(
            F.col("text").cast("string"), F.col("lang").cast("string")
        )
        .filter(F.col("lang").isNotNull())
        .mapInArrow(_count_ngrams_by_language, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    profiles = (
        top_k(counts, ["lang"], [F.desc("count"), F.col("gram")], profile_size)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.array("gram", F.col("place") - 1))))
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it cannot name languages"
        )
    return LanguageProfiles(
        profile_size,
        {lang: tuple(np.array(profile).T.copy()) for lang, profile in profiles},
    )


def identify_language(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score``, based only on each row's full ``text``, without a shuffle.

    ``score`` is ``1 - distance / max_distance``. The result is ``und`` with score 0 if the text is
    null or has no letters, or if there are no profiles. Ties go to the language whose name sorts
    first. Existing ``lang_pred`` and ``score`` columns are overwritten; other columns are preserved.
    """
    broadcast_profiles = documents.sparkSession.sparkContext.broadcast(profiles)

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        batches = text_batches(texts, BATCH_BYTES, MAX_BATCH_ROWS)
        return pa.concat_arrays(
            [broadcast_profiles.value.nearest(texts[rows]) for rows in batches]
        )

    prediction = predict_language(F.col("text").cast("string"))
    return documents.withColumns(
        {"lang_pred": prediction.lang_pred, "score": prediction.score}
    )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partial_counts = []
        for rows in text_batches(batch["text"], BATCH_BYTES, MAX_BATCH_ROWS):
            languages = batch["lang"][rows].dictionary_encode()
            language_idx, ngrams, counts = _count_ngrams(
                batch["text"][rows], languages.indices.to_numpy()
            )
            labels = languages.dictionary.take(language_idx)
            partial_counts.append(
                pa.table({"lang": labels, "gram": ngrams, "count": counts})
            )
        by_ngram = pa.concat_tables(partial_counts).group_by(
            ["lang", "gram"], use_threads=False
        )
        totals = by_ngram.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        yield from totals.select(["lang", "gram", "count"]).to_batches()


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(group, ngram, count)`` arrays for the grouped texts, sorted by group and n-gram."""
    letters, offsets = _to_letter_code_points(texts)
    group_prefix = np.repeat(group_ids.astype(np.uint64) << GRAM_BITS, np.diff(offsets))
    in_word = letters != SPACE
    bigrams = letters[:-1] << LETTER_BITS | letters[1:]
    trigrams = bigrams[:-1] << LETTER_BITS | letters[2:]
    keys = np.concatenate(
        [
            (group_prefix | letters)[in_word],
            (group_prefix[1:] | bigrams)[in_word[:-1] | in_word[1:]],
            (group_prefix[2:] | trigrams)[in_word[1:-1]],
        ]
    )
    keys.sort()
    run_offsets = arrays.find_run_offsets(keys)
    keys = keys[run_offsets[:-1]]
    ngrams = keys & ((1 << GRAM_BITS) - 1)
    return (
        (keys >> GRAM_BITS).view(np.int64),
        ngrams.view(np.int64),
        np.diff(run_offsets),
    )


def _to_letter_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of the lower-cased, space-padded texts.

    Everything except letters and their combining marks is replaced with a space.
    """
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    padded = [f" {text.decode(errors='replace').lower()} " for text in raw_texts]
    offsets = arrays.lengths_to_offsets(np.array([len(text) for text in padded]))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
    distinct_points = np.flatnonzero(np.bincount(code_points)[: 1 << LETTER_BITS])
    category_lookup = np.zeros(code_points.max() + 1, np.uint8)
    category_lookup[distinct_points] = [
        ord(unicodedata.category(chr(point))[0]) for point in distinct_points
    ]
    categories = category_lookup[code_points]
    in_word = categories == ord("L")
    is_mark = categories == ord("M")
    if is_mark.any():
        in_word = in_word[
            np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(code_points))))
        ]
    return np.where(in_word, code_points, SPACE).view(np.uint64), offsets
