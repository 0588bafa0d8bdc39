"""Toxicity scoring with a bag-of-subwords classifier.

Each word and its character n-grams are hashed to rows of an embedding table. A text is represented
by the mean of its embeddings, and a linear softmax layer turns that mean into a score (Joulin et
al., "Bag of Tricks for Efficient Text Classification", 2017). A misspelling unseen in training
shares most of its n-grams with the original word, so the two get similar vectors.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import arrays
from feedlake.llm.words import NON_PUNCTUATION_MASK, TokenizedTexts, text_batches

NGRAM_SIZES = range(3, 7)
BUCKET_BITS = 20
BATCH_BYTES = 1 << 21
STEP_BYTES = 1 << 19

# Learning rates, and the toxic-to-clean log frequency ratio above which an embedding is trained.
ROW_RATE, LAYER_RATE, BIAS_RATE = 60.0, 0.5, 1.0
MIN_EVIDENCE = 1.2

# Treat symbols that substitute for letters, as in "$cum", as word characters.
ALPHABET = bytes(
    is_word_byte or byte in b"@$*"
    for byte, is_word_byte in enumerate(NON_PUNCTUATION_MASK)
)


@dataclass(frozen=True)
class SubwordBags:
    """Sparse features that map each text to word IDs, and each distinct word to embedding rows."""

    words: np.ndarray
    text_offsets: np.ndarray
    rows: np.ndarray
    word_offsets: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> SubwordBags:
        """Tokenize texts into lowercase words, then hash each ``<word>`` and its n-grams."""
        tokens = TokenizedTexts.of(texts, ALPHABET, lower=True)
        word_ids, vocabulary = tokens.encoded()
        vocab_text, _ = arrays.from_binary(
            pc.binary_join_element_wise(b"<", b">", vocabulary), "u1"
        )
        vocab_text = vocab_text.tobytes().decode(errors="replace").lower()
        code_points = np.frombuffer(vocab_text.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        offsets = np.append(np.flatnonzero(code_points == ord("<")), len(code_points))
        remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(code_points)
        )

        bucket_table = np.full((len(code_points), len(NGRAM_SIZES) + 1), -1, np.int32)
        word_hashes = arrays.row_sums(
            arrays.chain(code_points, remaining_chars.view(np.uint64)), offsets
        )
        bucket_table[offsets[:-1], -1] = word_hashes >> (64 - BUCKET_BITS)
        hashes = np.zeros(len(code_points), np.uint64)
        code_points = np.pad(code_points, (0, NGRAM_SIZES[-1]))
        for size in range(1, NGRAM_SIZES[-1] + 1):
            hashes += code_points[size - 1 :][: len(hashes)]
            hashes *= arrays.GOLDEN_GAMMA
            if size in NGRAM_SIZES:
                buckets = (hashes >> (64 - BUCKET_BITS)).astype(np.int32)
                bucket_table[:, size - NGRAM_SIZES[0]] = np.where(
                    remaining_chars >= size, buckets, -1
                )
        counts = 1 + sum(
            np.maximum(np.diff(offsets) - size + 1, 0) for size in NGRAM_SIZES
        )
        sizes = np.maximum(arrays.row_sums(counts[word_ids], tokens.offsets), 1)
        return cls(
            word_ids,
            tokens.offsets,
            bucket_table[bucket_table >= 0],
            arrays.lengths_to_offsets(counts),
            sizes,
        )

    def average(self, values: np.ndarray) -> np.ndarray:
        """Average ``values``, one per embedding row, over each text. Texts without words get 0."""
        per_word = arrays.row_sums(values.take(self.rows), self.word_offsets).astype(
            np.float64
        )
        return (
            arrays.row_sums(per_word.take(self.words), self.text_offsets) / self.sizes
        )

    def spread(self, values: np.ndarray, row_count: int) -> np.ndarray:
        """Distribute per-text ``values`` over embedding rows (the transpose of :meth:`average`)."""
        per_token = np.repeat(values / self.sizes, np.diff(self.text_offsets))
        per_word = np.bincount(self.words, per_token, len(self.word_offsets) - 1)
        return np.bincount(
            self.rows, np.repeat(per_word, np.diff(self.word_offsets)), row_count
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Subword embeddings and a softmax layer over two classes, clean and toxic."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def pull(self) -> np.ndarray:
        """Return each embedding's contribution to the log-odds of the toxic class.

        Averaging and the output layer are both linear, so embeddings can be projected first.
        """
        return self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that each full text is toxic. The broadcast is a fixed 4 MB."""
        coefficients = spark.sparkContext.broadcast(self.pull())
        bias = self.bias

        @F.arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            bags = (
                SubwordBags.of(texts[rows]) for rows in text_batches(texts, BATCH_BYTES)
            )
            return pa.array(
                np.concatenate(
                    [
                        _predict_toxic_probability(bag, coefficients.value, bias)
                        for bag in bags
                    ]
                )
            )

        return predict_toxicity(text.cast("string"))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 16_000_000,
    dimensions: int = 8,
    steps: int = 200,
) -> ToxicityModel:
    """Train a model on ``documents(doc_id, text)`` and ``labels(doc_id, toxic)``.

    Training uses a hash-based sample of full texts, limited to ``max_rows`` rows and ``max_bytes``
    of text. Each class gets up to half of each limit, and sample weights restore the true class
    distribution. Rows with a null ID or a label other than 0 or 1 are ignored, and duplicate rows
    are used once. Unless both classes have examples, every text gets the same score: the fraction
    of toxic labels, or 0 if there are no labels.
    """
    texts = documents.select("doc_id", F.col("text").cast("string"))
    texts = texts.withColumn("draw", F.xxhash64("doc_id", "text"))
    labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    candidates = texts.select("doc_id", "draw", F.octet_length("text").alias("size"))
    candidates = (
        candidates.fillna(0, "size")
        .join(labels, "doc_id")
        .filter(F.col("size") <= max_bytes // 2)
    )
    class_counts = dict(labels.groupBy("toxic").count().collect())

    class_samples = []
    for label in (0, 1):
        class_sample = (
            candidates.filter(F.col("toxic") == label)
            .orderBy("draw")
            .limit(max_rows // 2)
            .toArrow()
        )
        class_samples.append(
            class_sample.filter(
                np.cumsum(class_sample["size"].to_numpy()) <= max_bytes // 2
            )
        )
    sample_keys = documents.sparkSession.createDataFrame(
        pa.concat_tables(class_samples)
    )
    sample_keys = sample_keys.select("draw", "toxic").distinct()
    sample = texts.join(F.broadcast(sample_keys), "draw").distinct().toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("toxic", "ascending")])
    toxic_share = class_counts.get(1, 0) / max(1, sum(class_counts.values()))
    targets = sample["toxic"].to_numpy()
    return fit(sample["text"].combine_chunks(), targets, toxic_share, dimensions, steps)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= threshold``) columns without a shuffle.

    Null, empty or wordless texts map to the zero vector, so only the bias determines their score.
    Identical texts get identical scores. Existing columns with these two names are overwritten;
    all other columns are preserved.
    """
    scored = documents.withColumn(
        "score", model.score(documents.sparkSession, F.col("text"))
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return documents.filter(
        model.score(documents.sparkSession, F.col("text")) < threshold
    )


def fit(
    texts: pa.Array,
    targets: np.ndarray,
    share: float,
    dimensions: int = 8,
    steps: int = 200,
) -> ToxicityModel:
    """Train the embeddings and the softmax layer jointly with mini-batch AdaGrad.

    A few words determine whether a long text is toxic, but the model could overfit to its many
    rare words. Each embedding's learning rate therefore grows with its association with the toxic
    class, and embeddings without one stay zero. This includes features typical of clean texts, so
    polite words cannot offset an insult.
    """
    rng = np.random.default_rng(0)
    weights = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    bias = np.log(np.maximum([1 - share, share], 1e-12))
    embeddings = np.zeros((1 << BUCKET_BITS, dimensions), np.float32)
    if not 0 < targets.sum() < len(targets):
        return ToxicityModel(embeddings, weights, bias)

    sample_weights = np.where(
        targets, share / targets.mean(), (1 - share) / (1 - targets.mean())
    )
    batches = [
        (SubwordBags.of(texts[rows]), rows) for rows in text_batches(texts, STEP_BYTES)
    ]
    learning_rates = _compute_learning_rates(
        [(bags, targets[rows]) for bags, rows in batches]
    )
    trainable_ids = np.flatnonzero(learning_rates)
    batches = [
        (_select_features(bags, learning_rates > 0), rows) for bags, rows in batches
    ]
    model = ToxicityModel(embeddings[trainable_ids], weights, bias)
    feature_accumulator = np.full(len(trainable_ids), 1e-18)
    layer_accumulator = 1e-18
    for step in range(steps):
        bags, rows = batches[step % len(batches)]
        error = (
            _predict_toxic_probability(bags, model.pull(), model.bias) - targets[rows]
        ) * sample_weights[rows]
        feature_grad = bags.spread(error, len(trainable_ids))
        layer_grad = np.outer(feature_grad @ model.embeddings, [-1, 1])
        feature_accumulator += feature_grad**2
        layer_accumulator += (layer_grad**2).sum()
        feature_updates = (
            learning_rates[trainable_ids] * feature_grad / np.sqrt(feature_accumulator)
        )
        model.embeddings[:] -= np.outer(feature_updates, model.weights @ [-1, 1])
        model.weights[:] -= LAYER_RATE * layer_grad / np.sqrt(layer_accumulator)
        model.bias[:] -= (
            BIAS_RATE * error.sum() * len(batches) / len(targets) * np.array([-1, 1])
        )
    embeddings[trainable_ids] = model.embeddings
    return replace(model, embeddings=embeddings)


def _predict_toxic_probability(
    bags: SubwordBags, coefficients: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    """Return the probability of the toxic class from a softmax over the two logits."""
    return np.exp(-np.logaddexp(0, bias[0] - bias[1] - bags.average(coefficients)))


def _compute_learning_rates(
    batches: list[tuple[SubwordBags, np.ndarray]],
) -> np.ndarray:
    """Compute each embedding's learning rate from the smoothed log ratio of its class frequencies."""
    counts = np.zeros((2, 1 << BUCKET_BITS))
    for bags, targets in batches:
        for label in (0, 1):
            counts[label] += bags.spread(
                (targets == label) * bags.sizes, 1 << BUCKET_BITS
            )
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    frequency = counts / totals + 1 / totals.min()
    log_ratio = np.log(frequency[1] / frequency[0])
    return ROW_RATE * np.maximum(log_ratio - MIN_EVIDENCE, 0) ** 2


def _select_features(bags: SubwordBags, feature_mask: np.ndarray) -> SubwordBags:
    """Select and reindex the embedding rows in ``feature_mask``. The rest count as zero vectors."""
    is_selected = feature_mask[bags.rows]
    rows = (np.cumsum(feature_mask, dtype=np.int32) - 1)[bags.rows[is_selected]]
    return replace(
        bags,
        rows=rows,
        word_offsets=arrays.lengths_to_offsets(is_selected)[bags.word_offsets],
    )
