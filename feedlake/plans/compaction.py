"""Compact the small files created by frequent appends to a layer.

Each run stages compacted files under the layer's hidden ``_compaction`` folder, writes a manifest
of file moves and validates row counts before moving anything. The layer is unchanged until the
manifest is marked as verified; after that, any later run can resume the moves. Files are swapped
per partition, with new files moved in before old ones are moved out, so loads never miss a key
and only the partitions being swapped show duplicate rows. Old files are retained in the run's
``replaced`` folder.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feedlake.functions.dates import ALL_DATES, DateRange
from feedlake.operators.broadcast import broadcast_if_small
from feedlake.schemas import LONG, build_schema
from feedlake.sources.folder import Folder
from feedlake.sources.layer import Layer
from feedlake.sources.tables import write_table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20

RUNS_FOLDER = "_compaction"
VERIFIED_MARKER = "_VERIFIED"
FINISHED_MARKER = "_FINISHED"

MAX_CONCURRENT_SWAPS = 8

_MOVE_SCHEMA = build_schema("origin", "destination", rows_gained=LONG)


def compact(
    layer: Layer,
    date_range: DateRange = ALL_DATES,
    target_bytes: int = TARGET_FILE_BYTES,
    swaps_at_once: int = MAX_CONCURRENT_SWAPS,
) -> DataFrame:
    """Compact the partitions in ``date_range`` that have more files than their size requires.

    Rows, columns and partition layout are preserved. Returns pre-compaction statistics for each
    partition: ``files``, ``bytes``, ``rows`` and the target file count ``wanted``. Increase
    ``swaps_at_once`` on object stores, where moving a file takes as long as copying it.
    """
    finish_compactions(layer, swaps_at_once)
    run_dir = f"{RUNS_FOLDER}/{uuid.uuid4().hex}"
    df = layer.with_all_fields(date_range).read_with_files(date_range)
    files = write_table(_list_data_files(df, layer), f"{layer.path}/{run_dir}/files")
    partition_stats = files.groupBy("_partition").agg(
        F.count("*").alias("files"),
        F.sum("bytes").alias("bytes"),
        F.sum("rows").alias("rows"),
        F.ceil(F.sum("bytes") / target_bytes).alias("wanted"),
    )
    candidates = partition_stats.filter(F.col("files") > F.col("wanted"))
    num_partitions, total_bytes = candidates.agg(F.count("*"), F.sum("bytes")).first()
    if num_partitions:
        candidates = broadcast_if_small(candidates, num_partitions)
        staging = replace(layer, path=f"{layer.path}/{run_dir}/merged")
        # Use several tasks per full-sized file so that two such files rarely hash to the same task.
        num_tasks = max(
            4 * total_bytes // target_bytes, layer.spark.sparkContext.defaultParallelism
        )
        staging.append(_repartition_by_output_file(df, layer, candidates, num_tasks))
        old_files = files.join(candidates, "_partition", "left_semi")
        moves = _plan_file_moves(
            old_files, _list_data_files(staging.read_with_files(), layer), run_dir
        )
        _check_row_counts(write_table(moves, f"{layer.path}/{run_dir}/moves"))
        Folder(layer.spark, layer.path).mark(f"{run_dir}/{VERIFIED_MARKER}")
        finish_compactions(layer, swaps_at_once)
    log.info("%d partitions of %s compacted", num_partitions, layer.path)
    return partition_stats.select("_partition.*", "files", "bytes", "rows", "wanted")


def finish_compactions(layer: Layer, swaps_at_once: int = MAX_CONCURRENT_SWAPS) -> None:
    """Apply the pending file moves of every verified run. Unverified runs are ignored."""
    root = Folder(layer.spark, layer.path)

    def swap_files(moves: list[Row]) -> None:
        for move in moves:
            root.move(unquote(move.origin), unquote(move.destination))

    for run_id in Folder(layer.spark, f"{layer.path}/{RUNS_FOLDER}").names():
        run_dir = f"{RUNS_FOLDER}/{run_id}"
        if not root.exists(f"{run_dir}/{VERIFIED_MARKER}") or root.exists(
            f"{run_dir}/{FINISHED_MARKER}"
        ):
            continue
        moves = layer.spark.read.parquet(f"{layer.path}/{run_dir}/moves")
        sorted_moves = moves.orderBy(
            "_partition", F.desc("rows_gained")
        ).toLocalIterator()
        swaps = (
            list(group) for _, group in groupby(sorted_moves, itemgetter("_partition"))
        )
        with ThreadPoolExecutor(swaps_at_once) as pool:
            for batch in batched(swaps, 8 * swaps_at_once):
                list(pool.map(swap_files, batch))
        root.mark(f"{run_dir}/{FINISHED_MARKER}")


def _partition(layer: Layer) -> Column:
    """Pack the partition values into a struct for use as a null-safe join key."""
    return F.struct(*layer.partition_by).alias("_partition")


def _list_data_files(df: DataFrame, layer: Layer) -> DataFrame:
    """Return each file's size and row count without reading any data columns.

    ``file`` is the URL-encoded path relative to the layer root.
    """
    path = F.substring_index("_file.file_path", "/", -len(layer.partition_by) - 1)
    size = F.col("_file.file_size").alias("bytes")
    return df.groupBy(_partition(layer), path.alias("file"), size).agg(
        F.count("*").alias("rows")
    )


def _repartition_by_output_file(
    df: DataFrame, layer: Layer, candidates: DataFrame, num_tasks: int
) -> DataFrame:
    """Repartition the candidate partitions' rows so that each output file is written by one task.

    Rows are hashed by source file name and row index, which distributes even duplicate rows
    evenly and is deterministic across task retries.
    """
    location_hash = F.xxhash64("_file.file_name", "_file.row_index").alias("_place")
    return (
        df.select("*", _partition(layer), location_hash)
        .drop("_file")
        .join(
            candidates.select("_partition", F.col("wanted").alias("_wanted")),
            "_partition",
        )
        .repartition(num_tasks, "_partition", F.pmod("_place", "_wanted"))
        .drop("_partition", "_place", "_wanted")
    )


def _plan_file_moves(
    old_files: DataFrame, new_files: DataFrame, run_dir: str
) -> DataFrame:
    def build_path(folder: str) -> Column:
        return F.concat(F.lit(f"{run_dir}/{folder}/"), "file")

    moves_in = new_files.select("_partition", build_path("merged"), "file", "rows")
    moves_out = old_files.select(
        "_partition", "file", build_path("replaced"), -F.col("rows")
    )
    return (
        moves_in.union(moves_out)
        .toDF("_partition", *_MOVE_SCHEMA.names)
        .hint("rebalance")
    )


def _check_row_counts(moves: DataFrame) -> None:
    row_count_deltas = moves.groupBy("_partition").agg(
        F.sum("rows_gained").alias("balance")
    )
    mismatch = row_count_deltas.filter(F.col("balance") != 0).first()
    if mismatch:
        raise RuntimeError(
            f"Compaction would change the row count of {mismatch['_partition']}"
        )
