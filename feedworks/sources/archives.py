"""ZIP archives read in parallel, entry by entry, never extracted to disk, and plain files beside them.

A first pass reads only each archive's central directory.  Its entries are then
spread over the tasks, and each task opens the archive with random access and
decompresses just its own entries, so one archive holding a large share of the
data is read by many tasks.  Entries are known by their place in the directory,
as two of them may share a name.  Directory entries are skipped.  A plain file
counts as one entry without a place or name.

Archives must be reachable from Python through Arrow's filesystem layer (local
or mounted paths, HDFS with libhdfs, S3).
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.session import default_parallelism, partition_count, write_table

LINES = pa.schema([("archive", pa.string()), ("entry", pa.string()), ("line_no", pa.int32()), ("line", pa.string())])
TEXTS = pa.schema([("archive", pa.string()), ("entry", pa.string()), ("text", pa.string())])
# A task hands its rows on whenever they hold this many characters, or this many rows.
BATCH_CHARS = 4_000_000
BATCH_ROWS = 8192
# A scan counts megabytes for opening each file, so its partitions hold few files.
# Listing an archive reads little but its directory, so one task takes this many of them.
PARTITIONS_LISTED_TOGETHER = 32


def _open(uri: str) -> pa.NativeFile:
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:") :]
    if uri.startswith("s3a://"):
        uri = "s3://" + uri[len("s3a://") :]
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def _is_archive(path: str) -> bool:
    return path.lower().endswith(".zip")


def _list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(path, place in the central directory) of every file entry."""
    schema = pa.schema([("path", pa.string()), ("place", pa.int32())])
    for batch in batches:
        found = []
        for path in batch.column("path").to_pylist():
            if not _is_archive(path):
                found.append({"path": path, "place": None})
            else:
                with _open(path) as raw, zipfile.ZipFile(raw) as archive:
                    found += [{"path": path, "place": i} for i, info in enumerate(archive.infolist()) if not info.is_dir()]
            if len(found) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(found, schema=schema)
                found = []
        yield pa.RecordBatch.from_pylist(found, schema=schema)


def _opened_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str | None, BinaryIO]]:
    """(path, entry name, entry content); items come in order, so an archive is opened once for all its entries here."""
    path, raw, archive = None, None, None
    try:
        for batch in batches:
            for wanted, place in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if wanted != path:
                    if raw:
                        raw.close()
                    path, raw = wanted, _open(wanted)
                    archive = zipfile.ZipFile(raw) if _is_archive(path) else None
                if archive is None:
                    yield path, None, raw
                    continue
                info = archive.infolist()[place]
                with archive.open(info) as content:
                    yield path, info.filename, content
    finally:
        if raw:
            raw.close()


def list_entries(files: DataFrame) -> DataFrame:
    """(path, place) of every entry of the files at ``path``; a plain file has one, without a place."""
    return write_table(files.select("path").mapInArrow(_list_entries, "path string, place int"), "file_entries")


def archives_under(spark: SparkSession, path: str) -> DataFrame:
    """The path of every ``*.zip`` below a folder."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "true")
    # Only the path column is selected, so no content is read here.
    paths = files.load(path).select("path")
    tasks = max((partition_count(paths) or 0) // PARTITIONS_LISTED_TOGETHER, default_parallelism(spark) or 0)
    return paths.coalesce(tasks) if tasks else paths


def _read(
    entries: DataFrame,
    root: str | None,
    rows_of: Callable[[BinaryIO], Iterator[tuple]],
    schema: pa.Schema,
    types: str,
    batch_rows: int,
) -> DataFrame:
    """``rows_of`` each of the listed ``entries``, after the file's and the entry's name."""
    prefix = None if root is None else root.rstrip("/") + "/"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, chars = [], 0

        def batch() -> pa.RecordBatch:
            columns = zip(*held, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        for source, entry, content in _opened_entries(batches):
            name = source.partition(prefix)[2] or source if prefix else source
            for row in rows_of(content):
                held.append((name, entry, *row))
                chars += len(row[-1])
                if chars >= BATCH_CHARS or len(held) >= batch_rows:
                    yield batch()
                    held, chars = [], 0
        if held:
            yield batch()

    tasks = max(1, min(entries.count(), default_parallelism(entries.sparkSession) or 1))
    # An archive's entries stay together unless it is large enough to span several ranges.
    spread = entries.repartitionByRange(tasks, "path", "place").sortWithinPartitions("path", "place")
    return spread.mapInArrow(read, types)


def _lines_of(content: BinaryIO) -> Iterator[tuple[int, str]]:
    text = io.TextIOWrapper(content, encoding="utf-8", errors="replace", newline="\n")
    for number, line in enumerate(text, start=1):
        yield number, line.removesuffix("\n")


def _text_of(content: BinaryIO) -> Iterator[tuple[str]]:
    yield (content.read().decode("utf-8", errors="replace").removesuffix("\n"),)


LINE_TYPES = "archive string, entry string, line_no int, line string"


def read_entry_lines(entries: DataFrame, root: str | None = None, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Every line of the listed ``entries``, as ``read_zip_lines`` gives them;
    those of a plain file have no entry."""
    return _read(entries, root, _lines_of, LINES, LINE_TYPES, batch_rows)


def read_zip_lines(spark: SparkSession, path: str, root: str | None = None, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Every line of every file entry of every ``*.zip`` under ``path``:
    (archive, entry, line_no, line), line numbers 1-based.

    Entries are decompressed as a stream, so a task never holds a whole entry.
    Lines split on ``\\n`` only (a ``\\r`` stays in the line), and a final
    newline does not start an empty line.  ``archive`` is the archive's path
    relative to ``root`` when given.
    """
    return read_entry_lines(list_entries(archives_under(spark, path)), root, batch_rows)


def read_zip_texts(spark: SparkSession, path: str, root: str | None = None, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """As ``read_zip_lines``, with each entry as one text (archive, entry,
    text), without the newline that ends its last line."""
    entries = list_entries(archives_under(spark, path))
    return _read(entries, root, _text_of, TEXTS, "archive string, entry string, text string", batch_rows)


def route_entries(entries: DataFrame, prefix: str = "env") -> DataFrame:
    """Entry texts as they are passed on: the lines of metadata entries (full
    name starting with ``prefix``) joined by '####', other entries unchanged."""
    joined = F.replace("text", F.lit("\n"), F.lit("####"))
    return entries.withColumn("text", F.when(F.col("entry").startswith(prefix), joined).otherwise(F.col("text")))
