"""Tests for writing and reading dictionary-compressed WARC archives, using synthetic pages."""

import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from feedlake.llm import queries, queries_sql, warc
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, run_duckdb_query, utc

LARGE, SMALL = "é" * 50, "x" * 99
PAGES = [
    (7, "https://a.example/x y\r\nWARC-Type: forged", LARGE),
    (3, None, LARGE),
    (3, None, LARGE),
    (None, "https://a.example/ü", LARGE),
    (4, "", SMALL),
    (5, "https://a.example/", SMALL),
    (8, "https://a.example/", None),
    (9, "https://a.example/", ""),
    (10, "https://a.example/", "\r\n\r\nWARC/1.1\r\n\x00"),
    (11, "https://a.example/", " ".join(map(str, range(300_000)))),
]


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_conflicting_columns(df).coalesce(2)


def test_edge_case_pages_round_trip(spark, tmp_path):
    archive_dir = str(tmp_path / "my archives")
    warc.write_archives(pages(spark, PAGES), archive_dir, archive_bytes=1500)
    records_df = warc.read_archives(spark, archive_dir)

    expected = [(n, None if n == 7 else (html or "").encode()) for n, _, html in PAGES]
    assert_same_rows(
        records_df.select("page_id", "payload"),
        [{"page_id": n, "payload": p} for n, p in expected],
    )
    resolved = {
        row["page_id"]: row for row in collect_rows(warc.resolve_revisits(records_df))
    }
    assert resolved[7] == resolved[3] | {
        "page_id": 7,
        "record_type": "revisit",
        "refers_to": 3,
    }
    assert resolved[7]["payload_bytes"] == 100
    assert (
        len(list(Path(archive_dir).iterdir()))
        == len(list(Path(archive_dir).glob("*.warc.zst")))
        > 2
    )


def test_each_record_is_a_frame_compressed_with_the_embedded_dictionary(
    spark, sample_dir, tmp_path
):
    pages_df = queries.read_corpus_table(spark, sample_dir, "pages")
    index = collect_rows(warc.write_archives(pages_df, str(tmp_path), utc(2024, 5, 6)))
    content = (tmp_path / index[0]["archive"]).read_bytes()
    magic, dict_size = struct.unpack_from("<II", content)
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(content[8 : 8 + dict_size])
    )

    records = [
        decompressor.decompress(content[row["offset"] :][: row["length"]])
        for row in index
    ]

    assert magic == 0x184D2A5D
    for row, record in zip(index, records):
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        assert b"Page-ID: %d\r\n" % row["page_id"] in header
        assert b"WARC-Date: 2024-05-06T00:00:00Z" in header
    size_without_dict = sum(len(zstandard.compress(record)) for record in records)
    assert sum(row["length"] for row in index) < 0.75 * size_without_dict


def test_rejects_overwrite_and_detects_truncated_archive(spark, tmp_path):
    warc.write_archives(pages(spark, PAGES[:1]), str(tmp_path))
    with pytest.raises(FileExistsError):
        warc.write_archives(pages(spark, PAGES), str(tmp_path))
    (archive,) = tmp_path.iterdir()
    # Truncate the archive to simulate corruption.
    archive.write_bytes(archive.read_bytes()[:-3])
    with pytest.raises(PythonException, match="ends inside a frame"):
        warc.read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "rows", [None, PAGES[:2] + PAGES[4:], []], ids=["sample", "odd", "empty"]
)
def test_query_matches_reference_sql(spark, sample_dir, tmp_path, rows):
    data_dir = sample_dir if rows is None else str(tmp_path)
    if rows is not None:
        pages(spark, rows).write.parquet(f"{data_dir}/pages.parquet")
    expected = run_duckdb_query(queries_sql.ARCHIVED_PAGES, data_dir)
    assert_same_rows(queries.archived_pages(spark, data_dir), expected)
