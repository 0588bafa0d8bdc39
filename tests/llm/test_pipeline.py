"""Tests for each stage of the corpus pipeline, using synthetic text."""

from random import Random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline
from feedlake.llm.queries import read_corpus_table, default_tokenizer_path
from feedlake.session import cut_lineage
from tests.llm.corpus import documents, mutate_text, random_text
from tests.support import collect_rows


def write_tables(spark, data_dir, rows, labels, benchmark_items):
    nulls = pa.nulls(len(rows), pa.string())
    char_counts = pa.array([text and len(text) or None for _, text in rows], pa.int64())
    tables = {
        "documents": documents(
            spark, rows, lang=nulls, source=nulls, n_chars=char_counts
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")


def test_each_stage_removes_only_its_target_cases(spark, tmp_path):
    rng = Random(6)
    texts = {
        n: random_text(rng, 80) + " blockhead" * 2 * (n % 4 == 0) for n in range(200)
    }
    question = random_text(rng, 30)
    unique_text = random_text(rng, 70)
    texts |= {
        200: texts[1],
        201: mutate_text(rng, texts[2], 1),
        202: f"{texts[3]} {unique_text}",
    }
    texts |= {
        203: f"{random_text(rng, 50)} {question}",
        204: None,
        205: "",
        None: "no id",
    }
    texts |= {206: random_text(rng, 20_000)}
    labels = [(n, int(n % 4 == 0)) for n in range(200)]
    write_tables(
        spark, tmp_path, [*texts.items(), (5, texts[5])], labels, [(1, question)]
    )
    docs_df = read_corpus_table(spark, tmp_path, "documents")
    *filters, (_, pack_stage) = corpus_pipeline.STAGES

    for (_, stage), removed_ids in zip(
        filters, [range(0, 200, 4), [200, 201], [], [203]], strict=True
    ):
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in removed_ids
        }
        input_df, docs_df = docs_df, cut_lineage(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        assert {row["doc_id"] for row in collect_rows(docs_df)} == set(texts)

    texts[202] = unique_text
    assert docs_df.filter("doc_id = 202").first().n_chars == len(unique_text)
    token_bytes_by_doc = dict.fromkeys(texts, b"")
    for chunk in collect_rows(
        pack_stage(spark, docs_df, str(tmp_path)).orderBy("piece")
    ):
        token_bytes_by_doc[chunk["doc_id"]] += chunk["ids"]
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    for doc_id, token_bytes in token_bytes_by_doc.items():
        assert tokenizer.decode(np.frombuffer(token_bytes, "<u4")[:-1]) == (
            texts[doc_id] or ""
        )


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
