"""Reports on the topics that publishers tag their articles with."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.sentiment import filter_valid_sentiments, sentiment_counts
from feedlake.functions.tags import normalise_topics
from feedlake.operators.dedupe import deduplicate_entries
from feedlake.operators.ranking import top_k
from feedlake.operators.totals import with_group_aggregates
from feedlake.schemas import KEY
from feedlake.session import cut_lineage, get_shuffle_partitions

TERMS_PER_CHUNK = 128


def explode_topics(news: DataFrame) -> DataFrame:
    """Emit each serving row once per distinct ``topic`` in ``term1`` and ``term2``."""
    return news.withColumn(
        "topic", F.explode(normalise_topics(F.array("term1", "term2")))
    )


def topic_sentiment(news: DataFrame) -> DataFrame:
    """Compare each source's net tone per topic with that of all other sources combined."""
    counts = (
        explode_topics(filter_valid_sentiments(news))
        .groupBy("topic", "source")
        .agg(*sentiment_counts())
    )
    net_count = F.col("positives") - F.col("negatives")
    total = F.col("positives") + F.col("negatives") + F.col("neutrals")
    # Each window partition has one row per source, regardless of the topic's article count.
    window = Window.partitionBy("topic")
    others_tone = F.try_divide(
        F.sum(net_count).over(window) - net_count, F.sum(total).over(window) - total
    )
    return counts.withColumns(
        {"net_tone": net_count / total, "others_net_tone": others_tone}
    )


def trending_topics(news: DataFrame, k: int = 10) -> DataFrame:
    """Return each week's top ``k`` topics by week-over-week gain in distinct headlines."""
    weekly = (
        explode_topics(news.filter(F.isnotnull("pubdate") & F.isnotnull(KEY)))
        .groupBy(F.trunc("pubdate", "week").alias("week_start"), "topic")
        .agg(F.count_distinct(KEY).alias("headlines"))
    )
    topic_window = Window.partitionBy("topic").orderBy(F.unix_date("week_start"))
    prev_week_count = F.sum("headlines").over(topic_window.rangeBetween(-7, -7))
    weekly = weekly.withColumn("previous", F.coalesce(prev_week_count, F.lit(0)))
    gain = F.col("headlines") - F.col("previous")
    ranked = top_k(
        weekly.filter(gain > 0), ["week_start"], [gain.desc(), F.col("topic")], k
    )
    return ranked.select("week_start", "place", "topic", "headlines", "previous")


def tag_pairs(entries: DataFrame, min_articles: int = 2) -> DataFrame:
    """Return tag pairs that co-occur in at least ``min_articles`` articles, with their lift.

    Pairs are generated within each tag list, avoiding a self-join. Identical lists are merged and
    terms below the minimum support are pruned first (the Apriori principle); neither step changes
    the result. Long lists are split into chunks to distribute pair generation across tasks.
    """
    tag_lists = cut_lineage(
        deduplicate_entries(entries, F.col("tags.term").alias("terms"))
        .groupBy(F.array_sort(normalise_topics(F.col("terms"))).alias("terms"))
        .agg(F.count("*").alias("articles"))
    )
    chunk_starts = F.sequence(F.lit(1), F.size("terms"), F.lit(TERMS_PER_CHUNK))
    chunk = F.slice("terms", F.col("start"), TERMS_PER_CHUNK)
    terms_after_a = F.slice(
        "terms", F.col("start") + F.col("index") + 1, F.size("terms")
    )
    pairs = (
        _keep_frequent_terms(tag_lists, min_articles)
        .withColumn("start", F.explode(chunk_starts))
        # Set the partition count explicitly, since AQE would coalesce based on the small input.
        .repartition(get_shuffle_partitions(entries.sparkSession), "list_id", "start")
        .select("articles", "terms", "start", F.posexplode(chunk).alias("index", "a"))
        .select("articles", "a", F.explode(terms_after_a).alias("b"))
        .groupBy(
            F.col("a.term").alias("term_a"),
            F.col("b.term").alias("term_b"),
            F.col("a.total").alias("articles_a"),
            F.col("b.total").alias("articles_b"),
        )
        .agg(F.sum("articles").alias("articles"))
        .filter(F.col("articles") >= min_articles)
    )
    tagged_count = tag_lists.agg(
        F.sum(F.when(F.size("terms") > 0, F.col("articles")))
    ).scalar()
    support_product = F.col("articles_a").cast("double") * F.col("articles_b")
    lift = (F.col("articles").cast("double") * tagged_count / support_product).alias(
        "lift"
    )
    return pairs.select(
        "term_a", "term_b", "articles", "articles_a", "articles_b", lift
    )


def _keep_frequent_terms(tag_lists: DataFrame, min_articles: int) -> DataFrame:
    """Filter each list to terms in at least ``min_articles`` articles, as sorted (term, total)."""
    exploded_terms = (
        tag_lists.withColumn("list_id", F.sha2(F.to_json("terms"), 256))
        .select("list_id", "articles", F.explode_outer("terms").alias("term"))
        .filter(F.isnotnull("term"))
    )
    return (
        with_group_aggregates(
            exploded_terms, ["term"], spread_by="list_id", total=F.sum("articles")
        )
        .filter(F.col("total") >= min_articles)
        .groupBy("list_id", "articles")
        .agg(F.sort_array(F.collect_list(F.struct("term", "total"))).alias("terms"))
    )
