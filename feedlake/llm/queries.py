"""Corpus operators with their production settings, exposed as functions of ``(spark, data_dir)``.

Models are trained on a fixed split of the documents, so the rows marked ``held_out`` in each
result show how well they perform on unseen text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.decontamination import compute_overlaps
from feedlake.llm.jaccard import cluster_near_duplicates
from feedlake.llm.language import identify_language, train_language_profiles
from feedlake.llm.neighbours import VectorIndex
from feedlake.llm.packing import pack_chunks
from feedlake.llm.pitman_yor import score_documents
from feedlake.llm.substrings import find_duplicate_substrings
from feedlake.llm.tokens import tokenize_into_chunks
from feedlake.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from feedlake.llm.warc import read_archives, resolve_revisits, write_archives
from feedlake.session import new_scratch_path, spread


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the one fold of ``num_folds`` excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == 2


def default_tokenizer_path() -> str:
    """Return the path of the 50,000-entry byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels that are not held out."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out(4))
    return train_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_language(
        documents, train_language_profiles(documents.filter(~held_out(4)))
    )
    return predictions.select(
        "doc_id", held_out(4).alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-grams and hash the remaining text."""
    deduplicated_df = find_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    remaining_text = F.trim(F.regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    digest = F.sha2(F.coalesce(remaining_text, F.lit("")), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding, calibrated to 0.95 recall."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = VectorIndex.build(embeddings)
    queries = embeddings.filter(F.col("vec_id") % 20 == 0)
    return index.search(queries, index.calibrate(queries).probes)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matched item ids."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return compute_overlaps(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored_df = score_toxicity(documents, build_toxicity_model(spark, data_dir))
    return scored_df.select(
        "doc_id", held_out(4).alias("held_out"), "score", "predicted"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read the records back and resolve revisits."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return resolve_revisits(read_archives(spark, archive_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on six of seven folds and return each document's log probability and perplexity."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_documents(
        documents.select("doc_id", "text", held_out(7).alias("held_out"))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return their positions and checksums."""
    documents = spread(read_corpus_table(spark, data_dir, "documents"))
    chunks = tokenize_into_chunks(documents, default_tokenizer_path())
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
