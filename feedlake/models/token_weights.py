"""A linear sentiment model supplied as a table of token weights."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import words
from feedlake.operators.broadcast import MAX_BROADCAST_ROWS
from feedlake.schemas import LONG, SENTIMENTS, build_schema

# Weights are integer thousandths, so sums are exact and ties do not depend on summation order.
WEIGHT_SCALE = 1000

_WEIGHT_SUMS_SCHEMA = build_schema(**dict.fromkeys(SENTIMENTS, LONG))

# Translation table that keeps a-z and maps all other bytes, including non-ASCII, to a space.
_LETTERS_ONLY = bytes(
    byte if ord("a") <= byte <= ord("z") else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class TokenWeightModel:
    """Predicts the label with the highest token weight sum, scored by its softmax probability.

    ``weights`` has one row per ``token`` with ``w_positive``, ``w_negative`` and ``w_neutral``.
    Ties resolve to neutral, then negative. A vocabulary of at most ``max_broadcast_tokens`` is
    broadcast so that scoring needs no shuffle; a larger one is joined instead.
    """

    weights: DataFrame
    max_broadcast_tokens: int = MAX_BROADCAST_ROWS

    def label(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``sentiment`` and ``score`` columns predicted from ``text_col``."""
        if self._vocabulary is None:
            sums_df = self._sums_by_join(df, text_col)
        else:
            sums_df = df.withColumn(
                "_sums", _sum_weights_by_lookup(F.col(text_col), self._vocabulary)
            )
        positive, negative, neutral = (
            F.coalesce(f"_sums.{name}", F.lit(0)) for name in SENTIMENTS
        )
        max_sum = F.greatest(positive, negative, neutral)
        prediction = F.when(neutral == max_sum, "neutral").when(
            negative == max_sum, "negative"
        )
        # Numerically stable softmax: subtract the maximum so exp() cannot overflow on long texts.
        exp_sum = sum(
            F.exp((x - max_sum) / WEIGHT_SCALE) for x in (positive, negative, neutral)
        )
        has_text = F.col(text_col).isNotNull()
        output_cols = {
            "sentiment": F.when(has_text, prediction.otherwise("positive")),
            "score": F.when(has_text, 1 / exp_sum),
        }
        return sums_df.withColumns(output_cols).drop("_sums")

    @cached_property
    def _vocabulary(self) -> Broadcast | None:
        # Splitting can produce leading and trailing empty strings, which must not match a token.
        valid_weights = self.weights.filter(F.col("token") != "")
        table = valid_weights.limit(self.max_broadcast_tokens + 1).toArrow()
        if table.num_rows > self.max_broadcast_tokens:
            return None
        return self.weights.sparkSession.sparkContext.broadcast(table.combine_chunks())

    def _sums_by_join(self, df: DataFrame, text_col: str) -> DataFrame:
        keyed_df = df.withColumn("_text_id", F.sha2(text_col, 256))
        tokens = keyed_df.select("_text_id", text_col).distinct()
        tokens = tokens.select(
            "_text_id", F.explode(words(F.col(text_col))).alias("token")
        )
        totals = F.struct(*[F.sum(f"w_{name}").alias(name) for name in SENTIMENTS])
        sums_df = (
            tokens.join(self.weights, "token")
            .groupBy("_text_id")
            .agg(totals.alias("_sums"))
        )
        # A derived join key forces a plain shuffle on both sides, which lets adaptive query
        # execution (AQE) split partitions skewed by heavily duplicated texts.
        sums_df = sums_df.select(F.unhex("_text_id").alias("_digest"), "_sums")
        joined_df = keyed_df.join(
            sums_df, F.unhex("_text_id") == F.col("_digest"), "left"
        )
        return joined_df.drop("_text_id", "_digest")


def _sum_weights_by_lookup(text: Column, vocabulary: Broadcast) -> Column:
    @F.arrow_udf(_WEIGHT_SUMS_SCHEMA)
    def sum_weights(texts: pa.Array) -> pa.Array:
        table = vocabulary.value
        tokens = _split_words(texts)
        matches = pc.index_in(tokens.flatten(), table["token"].combine_chunks())
        row_ids = pc.list_parent_indices(tokens).filter(matches.is_valid()).to_numpy()
        token_ids = matches.drop_null().to_numpy()
        sums = [
            np.bincount(
                row_ids, table[f"w_{name}"].to_numpy()[token_ids], len(texts)
            ).astype(np.int64)
            for name in SENTIMENTS
        ]
        return pa.StructArray.from_arrays(sums, SENTIMENTS)

    return sum_weights(F.lower(text))


def _split_words(texts: pa.Array) -> pa.Array:
    """Split a batch of texts on non-letters in two passes over its bytes, without a regex."""
    validity, offsets, data = texts.buffers()
    cleaned_data = pa.py_buffer(data.to_pybytes().translate(_LETTERS_ONLY))
    buffers = [validity, offsets, cleaned_data]
    cleaned_texts = pa.Array.from_buffers(
        texts.type, len(texts), buffers, offset=texts.offset
    )
    return pc.ascii_split_whitespace(cleaned_texts)
