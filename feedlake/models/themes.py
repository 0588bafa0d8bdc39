"""Discover themes in article text, without tags, by clustering TF-IDF vectors."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.sentiment import sentiment_counts
from feedlake.functions.text import extract_unicode_words
from feedlake.operators.ranking import top_k
from feedlake.session import cached, cut_lineage

# Document frequency bounds for informative words. The upper bound catches stop words and
# publisher boilerplate in any language.
MIN_DOC_FREQUENCY = 3
MAX_DOC_FRACTION = 0.1

# Weight for all other words, small enough to matter only in articles with no informative words.
FALLBACK_WEIGHT = 1e-3


def discover_themes(
    news: DataFrame, num_themes: int = 12, num_top_words: int = 8, seed: int = 1
) -> DataFrame:
    """Return the ``top_words``, article count and sentiment counts for each ``topic``.

    Every article is counted once. Articles with no words are grouped under a null topic.
    """
    assignments = cut_lineage(
        assign_themes(news, num_themes, seed).select(
            "topic",
            F.lower("sentiment").alias("sentiment"),
            _article_words().alias("words"),
        )
    )
    return (
        assignments.groupBy("topic")
        .agg(F.count("*").alias("articles"), *sentiment_counts())
        .join(_get_top_words(assignments, num_top_words), "topic", "left")
        .select("topic", "top_words", "articles", "positives", "negatives", "neutrals")
        .orderBy(F.desc("articles"), "topic")
    )


def assign_themes(
    news: DataFrame, num_themes: int, seed: int = 1, num_features: int = 2**16
) -> DataFrame:
    """Add each article's ``topic``, which is null only if it has no words in any script.

    News items are short and usually cover one subject, so hard clustering with spherical k-means
    separates them better than a mixture model such as LDA. Words are hashed into ``num_features``
    dimensions, so the model size is independent of the vocabulary size.
    """
    # Cosine distance is undefined for a zero vector, so pad empty word lists with an empty token.
    articles = news.withColumn("_words", _article_words())
    articles = articles.withColumn("_has_words", F.size("_words") > 0)
    padded_words = F.when(F.col("_has_words"), F.col("_words")).otherwise(F.lit([""]))
    tf = HashingTF(
        inputCol="_words", outputCol="_present", numFeatures=num_features, binary=True
    )
    hashed_df = tf.transform(articles.withColumn("_words", padded_words))

    kmeans = KMeans(
        featuresCol="_weights",
        predictionCol="_cluster",
        k=num_themes,
        distanceMeasure="cosine",
        maxIter=15,
        seed=seed,
    )
    with cached(hashed_df.select("_present", "_has_words")) as features_df:
        train_df = features_df.filter("_has_words")
        if train_df.isEmpty():
            return news.withColumn("topic", F.lit(None).cast("int"))
        idf_scaler = ElementwiseProduct(inputCol="_present", outputCol="_weights")
        idf_scaler.setScalingVec(_compute_idf_weights(train_df))
        model = kmeans.fit(idf_scaler.transform(train_df))
    topic = F.when(F.col("_has_words"), F.col("_cluster")).alias("topic")
    return model.transform(idf_scaler.transform(hashed_df)).select(*news.columns, topic)


def _article_words() -> Column:
    return F.array_distinct(extract_unicode_words(F.concat_ws(" ", "title", "summary")))


def _compute_idf_weights(hashed_df: DataFrame) -> np.ndarray:
    """Return each feature's IDF, or ``FALLBACK_WEIGHT`` outside the document frequency bounds."""
    model = IDF(inputCol="_present").fit(hashed_df)
    idf = model.idf.toArray()
    doc_freq = np.rint((model.numDocs + 1) / np.exp(idf) - 1)
    in_bounds = (doc_freq >= MIN_DOC_FREQUENCY) & (
        doc_freq <= MAX_DOC_FRACTION * model.numDocs
    )
    return np.where(in_bounds, idf, FALLBACK_WEIGHT)


def _get_top_words(assignments: DataFrame, num_words: int) -> DataFrame:
    """Return each topic's ``top_words``, ranked by TF-IDF."""
    n_docs = assignments.count()
    doc_freq = F.sum("count").over(Window.partitionBy("word"))
    in_bounds = doc_freq.between(MIN_DOC_FREQUENCY, MAX_DOC_FRACTION * n_docs)
    weight = F.col("count") * F.when(in_bounds, F.log(n_docs / doc_freq)).otherwise(
        FALLBACK_WEIGHT
    )
    grouped = assignments.select("topic", F.explode("words").alias("word")).groupBy(
        "topic", "word"
    )
    word_weights = grouped.count().withColumn("weight", weight)
    top_words = top_k(
        word_weights, ["topic"], [F.desc("weight"), F.col("word")], num_words
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy("topic").agg(
        F.array_join(ranked_words, ", ").alias("top_words")
    )
