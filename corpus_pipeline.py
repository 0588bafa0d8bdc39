"""Corpus preparation pipeline from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing the ``labels`` and ``benchmark`` tables. Every stage except
the last preserves the input columns, including extra ones. Texts are never truncated, and empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.decontamination import drop_contaminated, compute_overlaps
from feedlake.llm.jaccard import deduplicate_by_cluster, cluster_near_duplicates
from feedlake.llm.packing import pack_chunks
from feedlake.llm.queries import (
    read_corpus_table,
    default_tokenizer_path,
    build_toxicity_model,
)
from feedlake.llm.substrings import remove_duplicate_substrings
from feedlake.llm.tokens import tokenize_into_chunks
from feedlake.llm.toxicity import drop_toxic
from feedlake.session import cut_lineage


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents.

    Null or empty text gets the model's base score. Duplicate rows are all kept or all dropped.
    """
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (shingle Jaccard similarity >= 0.75).

    Duplicate rows are reduced to one. Rows with no words or no id are not clustered and are kept.
    """
    return deduplicate_by_cluster(docs, cluster_near_duplicates(docs))


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 20 or more words and recompute ``n_chars`` if present.

    A passage is kept in the document with the smallest id, with nulls ordered last. Documents left
    with no words, such as duplicate rows, are dropped; those that had none to begin with are kept.
    """
    deduplicated_df = remove_duplicate_substrings(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Other documents are unchanged, including those with null or empty text. Rows that share an id
    are dropped together.
    """
    return drop_contaminated(
        docs, compute_overlaps(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the resulting chunks into 1,024-token sequences.

    Null or empty text yields only the end token. Duplicate rows are each packed.
    """
    return pack_chunks(tokenize_into_chunks(docs, default_tokenizer_path()))


STAGES = [
    ("toxicity", without_toxic),
    ("jaccard_join", without_near_copies),
    ("substring_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
