"""Read and write WARC 1.1 web archives, compressed per record with a Zstandard dictionary.

A ``.warc.zst`` file starts with a skippable frame containing the dictionary. Each record is a
separate frame, which allows random access by offset, while the markup and headers shared by all
records are stored only once (IIPC, "Zstandard Compression for WARC Files 1.0").
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, count
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedlake.operators.broadcast import broadcast_if_small
from feedlake.operators.totals import with_group_aggregates
from feedlake.session import cut_lineage
from feedlake.sources.folder import Folder

# The header of the skippable dictionary frame: a magic number followed by the frame size.
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_HEADER, FRAME_HEADER_BYTES = "<II", 8

# Characters allowed unescaped in a URI, besides letters and digits.
URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

# Zstandard needs a training sample about ten times the size of the dictionary.
DICTIONARY_BYTES = 112_640
SAMPLE_RECORDS = 1_000
SAMPLE_BYTES_PER_RECORD = 16_384
READ_CHUNK_BYTES = 1 << 14

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "stated_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 25,
    level: int = 3,
) -> DataFrame:
    """Archive ``pages(page_id, url, html)`` in a new ``folder`` and return the record index.

    The payload is the UTF-8 encoded HTML, or empty for null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` is written as a response, and
    the rest as revisit records without a payload. Rows that repeat that smallest ID, or have a null
    ID, are also responses. A null URL is written as ``about:blank``. Other columns are ignored, and
    empty input produces no archive.

    Only digests are shuffled to find revisits. Files roll over at about ``archive_bytes``. They are
    published only when complete and their names depend only on the task's input, so a retried task
    overwrites its own files. ``folder`` must be accessible to both Spark and pyarrow.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string").cast("binary"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    digests = cut_lineage(
        pages.select("page_id", "digest", F.length("payload").alias("size"))
    )
    revisits = cut_lineage(
        _find_revisits(digests.where(F.col("size") >= min_revisit_bytes))
    )
    revisits = broadcast_if_small(revisits, revisits.count())
    records = pages.join(revisits, ["page_id", "digest"], "left")

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    dictionary = _train_dictionary(pages, digests.count(), date, level)
    write = partial(
        _write_partition, target.create(), dictionary, date, archive_bytes, level
    )
    sorted_records = records.sortWithinPartitions("page_id", "digest", "url")
    return cut_lineage(
        sorted_records.mapInArrow(write, from_arrow_schema(INDEX_SCHEMA))
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records archived in ``folder`` as :data:`RECORD_SCHEMA`.

    Every frame has a checksum, so a corrupt or truncated archive fails the job.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(folder)
    )
    return files.select("content").mapInArrow(
        _read_files, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Compute each record's ``payload_bytes`` and ``payload_digest`` from the stored payload.

    A revisit inherits both from the response it references, and ``refers_to`` is that response's
    page ID. These columns are null if the response is missing from ``records``.
    """
    is_response = F.col("record_type") == "response"
    payload_metadata = F.struct(
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "page_id",
    )
    record_metadata = records.select(
        "page_id",
        "record_type",
        F.coalesce("refers_to_record", "record_id").alias("holder"),
        F.when(is_response, payload_metadata).alias("stored"),
    )
    resolved = with_group_aggregates(
        cut_lineage(record_metadata), ["holder"], "page_id", held=F.max("stored")
    )
    refers_to = F.when(~is_response, F.col("held.page_id")).alias("refers_to")
    return resolved.select(
        "page_id", "held.payload_bytes", "held.payload_digest", "record_type", refers_to
    )


def _find_revisits(digests: DataFrame) -> DataFrame:
    valid_digests = digests.select("page_id", "digest").dropna()
    with_original_id = with_group_aggregates(
        valid_digests, ["digest"], "page_id", original=F.min("page_id")
    )
    return with_original_id.where(F.col("page_id") != F.col("original")).distinct()


def _train_dictionary(
    pages: DataFrame, page_count: int, date: str, level: int
) -> bytes:
    """Train a Zstandard dictionary on a bounded, uniform sample of records."""
    stride = max(1, page_count // SAMPLE_RECORDS)
    sample = (
        pages.where(F.pmod(F.xxhash64("page_id", "url"), F.lit(stride)) == 0)
        .withColumns(
            {c: F.substring(c, 1, SAMPLE_BYTES_PER_RECORD) for c in ("url", "payload")}
        )
        .orderBy("digest", "page_id")
        .take(SAMPLE_RECORDS)
    )
    records = [_build_page_record(page.asDict(), date) for page in sample]
    size = min(DICTIONARY_BYTES, sum(map(len, records)) // 10)
    # Training fails with too few samples, so pad small inputs with warcinfo records.
    records += [_build_warcinfo_record(str(i), date) for i in range(64 - len(records))]
    return zstandard.train_dictionary(
        max(size, 1024), records, k=512, d=8, level=level
    ).as_bytes()


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def _serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    fields = fields | {"Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: feedlake\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, date: str) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(date, page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or b"about:blank", URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_headers += b"Content-Length: %d\r\n\r\n" % len(page["payload"])
    if page.get("original") is None:
        return _serialize_record(fields, http_headers + page["payload"])
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _make_record_id(date, page["original"], page["digest"]),
    }
    return _serialize_record(fields, http_headers)


def _write_partition(
    folder: str,
    dictionary: bytes,
    date: str,
    archive_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    compress = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    ).compress
    task = TaskContext.get()
    slices = (
        batch[start : start + 256]
        for batch in batches
        for start in range(0, len(batch), 256)
    )
    pages = chain.from_iterable(rows.to_pylist() for rows in slices)
    for file_number, first_page in zip(count(), pages):
        name = f"part-{task.partitionId():06d}-{file_number:04d}.warc.zst"
        temp_path = f"{root}/.{name}.{task.taskAttemptId()}"
        index = []
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as archive:
            archive.write(
                struct.pack(FRAME_HEADER, DICTIONARY_MAGIC, len(dictionary))
                + dictionary
            )
            archive.write(compress(_build_warcinfo_record(name, date)))
            for page in chain([first_page], pages):
                offset, length = archive.tell(), archive.write(
                    compress(_build_page_record(page, date))
                )
                index.append(
                    dict(
                        zip(INDEX_SCHEMA.names, (page["page_id"], name, offset, length))
                    )
                )
                if offset + length >= archive_bytes:
                    break
        fs.move(temp_path, f"{root}/{name}")
        yield pa.RecordBatch.from_pylist(index, INDEX_SCHEMA)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            records = map(
                _parse_record, _decompress_frames(memoryview(content.as_buffer()))
            )
            for rows in batched(filter(None, records), 256):
                yield pa.RecordBatch.from_pylist(list(rows), RECORD_SCHEMA)


def _decompress_frames(archive: memoryview) -> Iterator[bytes]:
    magic, size = struct.unpack_from(FRAME_HEADER, archive)
    position, dictionary = 0, None
    if magic == DICTIONARY_MAGIC:
        position = FRAME_HEADER_BYTES + size
        dictionary = zstandard.ZstdCompressionDict(
            bytes(archive[FRAME_HEADER_BYTES:position])
        )
    decompressor = zstandard.ZstdDecompressor(dictionary)
    while position != len(archive):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            chunk = archive[position : position + READ_CHUNK_BYTES]
            if not chunk:
                raise EOFError("The archive ends inside a frame")
            parts.append(frame.decompress(chunk))
            position += len(chunk)
        position -= len(frame.unused_data)
        yield b"".join(parts)


def _parse_record(record: bytes) -> dict | None:
    header, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    if fields.get("WARC-Type") not in ("response", "revisit"):
        return None
    payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "refers_to_record": fields.get("WARC-Refers-To"),
        "stated_digest": fields.get("WARC-Payload-Digest"),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }
