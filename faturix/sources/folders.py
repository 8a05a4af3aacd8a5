"""Executor-side listing, reading and writing of files in a shared directory.

Spark's file sources resolve their input files before a job starts, so a table of file names cannot drive
them. Here file names are rows: a join can select the files to open, and the listing is never collected to
the driver. Tasks access the directory through Arrow's file systems: a mounted path, HDFS, S3, GCS or Azure.
"""

import uuid
from collections.abc import Callable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faturix.runtime import files
from faturix.runtime.session import get_shuffle_partitions
from faturix.runtime.shipping import ship_package

Batches = Iterator[pa.RecordBatch]
PartitionFunction = Callable[[FileSystem, str, Batches], Batches]

_SOURCE_FILE_COLUMN = "arquivo_origem"
_LISTING_SCHEMA = f"{_SOURCE_FILE_COLUMN} string, size long"
_BATCH_BYTES = 16 * 1024 * 1024
_LISTING_BATCH_SIZE = 50_000
_READ_AHEAD_BYTES = 64 * 1024


def _map_with_filesystem(
    df: DataFrame, directory: str, partition_fn: PartitionFunction, schema: str
) -> DataFrame:
    ship_package(df.sparkSession)
    path = files.FileSystem(df.sparkSession, directory).qualified(directory)
    uri = quote(path.replace("s3a://", "s3://", 1), safe="/:@")
    return df.mapInArrow(
        lambda batches: partition_fn(*FileSystem.from_uri(uri), batches), schema
    )


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _list_directory(fs: FileSystem, root: str, _: Batches) -> Batches:
    entries = [entry for entry in fs.get_file_info(FileSelector(root)) if entry.is_file]
    for start in range(0, len(entries), _LISTING_BATCH_SIZE):
        chunk = entries[start : start + _LISTING_BATCH_SIZE]
        yield pa.record_batch(
            {
                _SOURCE_FILE_COLUMN: [entry.base_name for entry in chunk],
                "size": [entry.size for entry in chunk],
            }
        )


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List the name (``arquivo_origem``) and ``size`` of files directly in ``directory``, including empty files."""
    return _map_with_filesystem(
        spark.range(1, numPartitions=1), directory, _list_directory, _LISTING_SCHEMA
    )


def poll_files(spark: SparkSession, directory: str) -> DataFrame:
    """Stream the output of :func:`list_files`, listing the directory in a task on every trigger."""
    triggers_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return _map_with_filesystem(
        triggers_df, directory, _list_directory, _LISTING_SCHEMA
    )


def _read_whole_files(fs: FileSystem, root: str, batches: Batches) -> Batches:
    names, contents, buffered_bytes = [], [], 0
    for (name,) in _iter_rows(batches):
        with fs.open_input_file(f"{root}/{name}") as file:
            contents.append(file.read())
        names.append(name)
        buffered_bytes += len(contents[-1])
        if buffered_bytes >= _BATCH_BYTES or len(names) >= _LISTING_BATCH_SIZE:
            yield pa.record_batch({_SOURCE_FILE_COLUMN: names, "conteudo": contents})
            names, contents, buffered_bytes = [], [], 0
    if names:
        yield pa.record_batch({_SOURCE_FILE_COLUMN: names, "conteudo": contents})


def read_files(listing_df: DataFrame, directory: str) -> DataFrame:
    """Read each file in ``listing_df``, returning its name (``arquivo_origem``) and content (``conteudo``)."""
    names_df = listing_df.select(_SOURCE_FILE_COLUMN).repartition(
        get_shuffle_partitions(listing_df.sparkSession), _SOURCE_FILE_COLUMN
    )
    return _map_with_filesystem(
        names_df,
        directory,
        _read_whole_files,
        f"{_SOURCE_FILE_COLUMN} string, conteudo binary",
    )


def _read_lines_in_range(file: pa.NativeFile, start: int, length: int) -> list[bytes]:
    """Read the lines that begin in the byte range ``[start, start + length)``, keeping their trailing LF."""
    file.seek(max(start - 1, 0))
    chunks = [file.read(length + 1).partition(b"\n")[2] if start else file.read(length)]
    while chunks[-1] and not chunks[-1].endswith(b"\n"):
        chunks.append(b"".join(file.read(_READ_AHEAD_BYTES).partition(b"\n")[:2]))
    *complete_lines, remainder = b"".join(chunks).split(b"\n")
    return [line + b"\n" for line in complete_lines] + (
        [remainder] if remainder else []
    )


def _read_splits(
    split_bytes: int, fs: FileSystem, root: str, batches: Batches
) -> Batches:
    for name, start in _iter_rows(batches):
        with fs.open_input_file(f"{root}/{name}") as file:
            lines = _read_lines_in_range(file, start, split_bytes)
        if n := len(lines):
            yield pa.record_batch(
                {
                    _SOURCE_FILE_COLUMN: [name] * n,
                    "split": [start] * n,
                    "line": range(n),
                    "bytes": lines,
                }
            )


def read_lines_in_splits(
    listing_df: DataFrame, directory: str, split_bytes: int
) -> DataFrame:
    """Read the files in ``listing_df`` in splits, returning one row per line.

    Each row has the line's ``bytes``, its ``split`` offset and its ``line`` index within that split.
    """
    splits_df = listing_df.selectExpr(
        _SOURCE_FILE_COLUMN,
        f"explode(sequence(0L, greatest(size - 1, 0), {split_bytes})) AS split",
    )
    splits_df = splits_df.repartition(
        get_shuffle_partitions(listing_df.sparkSession), _SOURCE_FILE_COLUMN, "split"
    )
    schema = f"{_SOURCE_FILE_COLUMN} string, split long, line long, bytes binary"
    return _map_with_filesystem(
        splits_df, directory, partial(_read_splits, split_bytes), schema
    )


def _write_files(fs: FileSystem, root: str, batches: Batches) -> Batches:
    temp_path = f"{root}/.incoming-{uuid.uuid4().hex}"
    num_written = 0
    for name, content in _iter_rows(batches):
        if "/" in name or name in ("", ".", ".."):
            raise ValueError(f"Not a plain file name: {name!r}")
        with fs.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        fs.move(temp_path, f"{root}/{name}")
        num_written += 1
    yield pa.record_batch({"written": [num_written]})


def unpack_archive(archive_df: DataFrame, directory: str) -> int:
    """Write each row's ``conteudo`` to the file ``arquivo_origem`` in ``directory``; return the file count.

    Each file is written to a temporary path and renamed once complete, so task retries are idempotent
    and a stream can watch the directory without reading partial files.
    """
    files.FileSystem(archive_df.sparkSession, directory).make_folder(directory)
    counts_df = _map_with_filesystem(
        archive_df.select(_SOURCE_FILE_COLUMN, "conteudo"),
        directory,
        _write_files,
        "written long",
    )
    return counts_df.agg(F.sum("written")).first()[0] or 0
