"""Read export and register CSV files from directories into the inbox table format.

Tasks list, open and write files directly through PyArrow file systems, because Spark's built-in file
sources collect the full listing in one process and skip zero-byte files. The directory tree is
listed level by level and the current files are selected from that listing. Only then are they
partitioned by size and opened. Large files are divided into splits.
"""

from __future__ import annotations

import re
import sys
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator
from functools import partial, reduce
from io import BufferedReader
from itertools import islice
from posixpath import dirname
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fumetrace.distributed.layout import (
    repartition_by_cost,
    repartition_without_coalescing,
)
from fumetrace.distributed.scratch import materialize
from fumetrace.functions.formulas import with_columns, text
from fumetrace.schemas import BOOLEAN, LONG, TEXT, table
from fumetrace.sources.csv_pieces import (
    compute_byte_ranges,
    align_splits_to_records,
    as_single_splits,
)
from fumetrace.sources.filesystem import exists, make_folder, resolve_store_and_path
from fumetrace.sources.inbox import (
    EXPORT,
    IS_KNOWN_KIND,
    REGISTER,
    repartition_current_files,
    get_current_files,
)

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# Approximate number of bytes of a file that a task holds in memory at a time.
DEFAULT_SPLIT_BYTES = 4 << 20
# Matches `<run>/export.csv`, `<run>/export (2).csv`, `<run>/export/<file>` or `run_id=<run>/kind=export/<file>`.
_RUN_FILE_PATTERN = text(
    rf"/(?:run_id=)?(-?[0-9]+)/(?:kind=)?({EXPORT}|{REGISTER})[^/]*(?:/[^/]+)?$"
)
_LISTING_SCHEMA = table(path=TEXT, is_file=BOOLEAN, n_bytes=LONG, changed_millis=LONG)
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_TASK = 32 << 20
# Opening a file takes about as long as parsing this many bytes into records.
_FILE_OPEN_COST_BYTES = 16 << 10
_RUNS_PER_FOLDER = 1000


def _open_filesystem(store: str, path: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system for a Hadoop store URI, and the path within that file system."""
    if store == "file://":
        return fs.LocalFileSystem(), path
    filesystem, base_path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", store))
    return filesystem, base_path.rstrip("/") + path


def _list_entries(store: str, location: str) -> Iterator[dict]:
    """Yield a directory's non-hidden files and subdirectories, or the file itself if `location` is a file."""
    filesystem, path = _open_filesystem(store, location)
    path_info = filesystem.get_file_info(path)
    for info in (
        [path_info]
        if path_info.is_file
        else filesystem.get_file_info(fs.FileSelector(path))
    ):
        name = info.path.removeprefix(path)
        if info.type in (
            fs.FileType.File,
            fs.FileType.Directory,
        ) and not name.startswith(("/.", "/_")):
            yield dict(
                zip(
                    _LISTING_SCHEMA.names,
                    (
                        location + name,
                        info.is_file,
                        info.size,
                        (info.mtime_ns or 0) // 10**6,
                    ),
                )
            )


def _list_folders(batches: Batches, store: str) -> Batches:
    """Expand each `path` into its directory entries."""
    entries = (
        entry
        for batch in batches
        for path in batch["path"].to_pylist()
        for entry in _list_entries(store, path)
    )
    while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, to_arrow_schema(_LISTING_SCHEMA))


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list the `store`, `path`, `n_bytes` and `changed_millis` of every file at or below a location.

    Directories are repartitioned at each level, so the listing stays parallel even if the whole tree is
    under a single subdirectory. Each level is materialized, so executor loss cannot change the listing.
    """
    if not exists(spark, location):
        raise FileNotFoundError(location)
    store, root = resolve_store_and_path(spark, location)
    folders = spark.range(1, numPartitions=1).selectExpr(f"{text(root)} AS path")
    levels = []
    while True:
        levels.append(
            materialize(
                folders.mapInArrow(partial(_list_folders, store=store), _LISTING_SCHEMA)
            )
        )
        subfolders = levels[-1].where("NOT is_file").select("path")
        if subfolders.isEmpty():
            return with_columns(
                reduce(DataFrame.union, levels).where("is_file"), store=text(store)
            ).drop("is_file")
        folders = repartition_without_coalescing(subfolders, ["path"])


def _to_inbox_metadata(files: DataFrame, run_id_expr: str, kind_expr: str) -> DataFrame:
    """Convert a file listing to inbox rows without content, dropping files for which `run_id_expr` gives no run ID."""
    return files.selectExpr(
        "xxhash64(path) AS file_id",
        f"try_cast({run_id_expr} AS BIGINT) AS run_id",
        f"{kind_expr} AS kind",
        "path AS file_name",
        "TIMESTAMP_NTZ '1970-01-01' + changed_millis * INTERVAL 1 MILLISECOND AS arrived_at",
        "store",
        "n_bytes",
    ).where("run_id IS NOT NULL")


def _read_lines_in_range(file: BinaryIO, start: int, stop: int, n_bytes: int) -> dict:
    """Return the complete `lines` starting in a byte range, one character per byte, and their `first_byte` offset."""
    if start:
        file.seek(start - 1)
        file.readline(stop - start + 1)
    first_byte = file.tell()
    lines = _read_exactly(file, first_byte, stop)
    if lines and not lines.endswith(b"\n"):
        lines += file.readline(n_bytes - stop)
    return {
        "first_byte": first_byte,
        "lines": (lines if start else lines.removeprefix(BOM_UTF8)).decode("latin-1"),
    }


def _read_split_text(file: BinaryIO, start: int, stop: int, head_stop: int) -> dict:
    """Read a split's `content` and its file's `head`. Invalid UTF-8 bytes become replacement characters."""
    byte_ranges = {"head": (0, head_stop), "content": (start, stop)}
    return {
        name: _read_exactly(file, *bounds).decode(errors="replace")
        for name, bounds in byte_ranges.items()
    }


def _read_exactly(file: BinaryIO, start: int, stop: int) -> bytes:
    file.seek(start)
    data = file.read(stop - start)
    if len(data) < stop - start:
        raise OSError("a file has become shorter since it was listed")
    return data


def _map_file_reader(
    df: DataFrame,
    reader: Callable[..., dict],
    arg_columns: list[str],
    schema: StructType,
) -> DataFrame:
    """Open each row's file on the executor and add the fields returned by `reader` as columns."""

    def read_files(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            for store, file_name, *args in zip(
                *(column.to_pylist() for column in columns)
            ):
                filesystem, path = _open_filesystem(store, file_name)
                with BufferedReader(filesystem.open_input_file(path)) as file:
                    yield pa.array(
                        [reader(file, *args)], pa.struct(to_arrow_schema(schema))
                    )

    result_col = F.arrow_udf(read_files, schema)("store", "file_name", *arg_columns)
    return df.withColumn("found", result_col).select(*df.columns, "found.*")


def _split_files(files: DataFrame, piece_bytes: int) -> DataFrame:
    """Split files on record boundaries. Only files larger than `piece_bytes` are opened to find the boundaries."""
    large_files = files.where(f"n_bytes > {piece_bytes}")
    ranges = _repartition_by_size(compute_byte_ranges(large_files, piece_bytes))
    lines = _map_file_reader(
        ranges,
        _read_lines_in_range,
        ["start", "stop", "n_bytes"],
        table(first_byte=LONG, lines=TEXT),
    )
    return as_single_splits(files.where(f"n_bytes <= {piece_bytes}")).unionByName(
        materialize(align_splits_to_records(lines))
    )


def _repartition_by_size(ranges: DataFrame) -> DataFrame:
    return repartition_by_cost(
        ranges,
        f"stop - start + {_FILE_OPEN_COST_BYTES}",
        ["file_name", "start"],
        _BYTES_PER_TASK,
    )


def _read_current_files(listing: DataFrame, piece_bytes: int) -> DataFrame:
    """Select the current files from a listing, partition their splits by size, and read them on the executors."""
    if piece_bytes < 1:
        raise ValueError("piece_bytes must be positive")
    current_files = get_current_files(listing)
    all_small = listing.where(f"n_bytes > {piece_bytes}").isEmpty()
    splits = _repartition_by_size(
        as_single_splits(current_files)
        if all_small
        else _split_files(current_files, piece_bytes)
    )
    offset_columns = ["start", "stop", "head_stop"]
    return _map_file_reader(
        splits, _read_split_text, offset_columns, table(head=TEXT, content=TEXT)
    ).drop("store", *offset_columns)


def scan_runs(
    spark: SparkSession, root: str, piece_bytes: int = DEFAULT_SPLIT_BYTES
) -> DataFrame:
    """Read each run's current export and register from `root`, which contains one directory per run at any depth.

    A run directory is named after its run ID, and its entries start with `export` or `register`. If there
    are several files of one kind, the most recently modified is current and the others are never
    opened. Every task reads about the same number of bytes, and file contents are not shuffled.

    Files are read in splits of about `piece_bytes`, which does not affect their records or record numbers.
    Data that an instrument appends after the listing is left for the next scan, so task retries read the same bytes.
    """
    listing = _to_inbox_metadata(
        list_files(spark, root),
        *(f"regexp_extract(path, {_RUN_FILE_PATTERN}, {group})" for group in (1, 2)),
    )
    return _read_current_files(listing, piece_bytes)


def scan_file_pair(
    spark: SparkSession, export_file: str, register_file: str, run_id: int = 1
) -> DataFrame:
    """Read one run's export and register from explicit paths, regardless of their file names."""
    paths_by_kind = {EXPORT: export_file, REGISTER: register_file}
    export, register = (
        _to_inbox_metadata(list_files(spark, path), str(run_id), text(kind))
        for kind, path in paths_by_kind.items()
    )
    return _read_current_files(export.union(register), DEFAULT_SPLIT_BYTES)


def _write_files(batches: Batches, store: str) -> Batches:
    """Write each `content` to its `path`. Task retries are idempotent."""
    for batch in batches:
        for file_name, content in zip(*batch.columns):
            filesystem, path = _open_filesystem(store, file_name.as_py())
            filesystem.create_dir(dirname(path))
            with filesystem.open_output_stream(path) as file:
                file.write(content.as_buffer())
        yield batch.select(["path"])


def unpack_inbox(files: DataFrame, root: str) -> None:
    """Write each run's current export and register to the empty directory `root`, in the layout `scan_runs` reads."""
    make_folder(files.sparkSession, root)
    store, path = resolve_store_and_path(files.sparkSession, root)
    relative_path_expr = f"format_string('/runs-%d/%d/%s.csv', run_id DIV {_RUNS_PER_FOLDER}, run_id, kind)"
    current_files = repartition_current_files(files.where(IS_KNOWN_KIND))
    output_files = current_files.selectExpr(
        f"{text(path)} || {relative_path_expr} AS path", "nvl(content, '') AS content"
    )
    output_files.mapInArrow(
        partial(_write_files, store=store), table(path=TEXT)
    ).count()
