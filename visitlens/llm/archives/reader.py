"""Read records from ZIP-packaged web archives without extracting them.

The first pass reads each package's central directory and indexes. Index entries are then
partitioned by byte range, so large packages are read in parallel. Revisits are joined to their
originals using only the index entries, so payloads are never shuffled.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from posixpath import basename

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, floor, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitlens.llm.archives import zip_directory
from visitlens.llm.archives.records import (
    REVISIT_MIME,
    Record,
    parse_index_line,
    parse_record,
)
from visitlens.llm.archives.zip_directory import ArchiveError, ZipMember
from visitlens.operators.joins import salted_join_by_count
from visitlens.sources.workspace import materialize_to_parquet

_INDEX_SCHEMA = (
    "path string, offset long, length long, digest string, is_revisit boolean"
)
_RECORD_SCHEMA = """
    path string, offset long, record_type string, url string, page_id long, refers_to long,
    payload binary
"""
_BATCH_ROWS, _BATCH_BYTES = 4096, 4 << 20
_READ_AHEAD_BYTES = 1 << 20


def list_packages(
    spark: SparkSession, folder: str, pattern: str = "*.wacz"
) -> DataFrame:
    """List the ``path`` of every package under ``folder`` without reading its contents."""
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)
    return reader.format("binaryFile").load(folder).select("path")


def _open(uri: str) -> pa.NativeFile:
    fs, path = zip_directory.locate(uri)
    return fs.open_input_file(path)


@contextmanager
def _archive_error_context(path: str) -> Iterator[None]:
    try:
        yield
    except (ArchiveError, zlib.error) as error:
        raise ArchiveError(f"{path}: {error}") from error


def _iter_index_lines(file: pa.NativeFile, index: ZipMember) -> Iterator[bytes]:
    chunks, partial_line = index.chunks(file), b""
    if index.name.endswith(".gz"):
        chunks = zip_directory.decompress_chunks(chunks, 16 + zlib.MAX_WBITS)
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _iter_package_entries(path: str, file: pa.NativeFile) -> Iterator[tuple]:
    members = list(zip_directory.members(file))
    archives = {
        basename(member.name): (member, member.data_offset(file))
        for member in members
        if member.name.endswith((".warc", ".warc.gz"))
    }
    indexes = [
        m for m in members if m.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ]
    if archives and not indexes:
        raise ArchiveError("the package has no index")

    for index in indexes:
        for entry in filter(
            None, map(parse_index_line, _iter_index_lines(file, index))
        ):
            member, data_offset = archives.get(basename(entry["filename"]), (None, 0))
            offset = int(entry["offset"])
            length = int(entry["length"])
            if not member or member.method != zip_directory.STORED:
                raise ArchiveError(
                    f"{entry['filename']} is missing, or not stored as it is"
                )
            if not 0 <= offset <= member.size - length:
                raise ArchiveError(f"an entry lies outside {member.name}")
            is_revisit = entry.get("mime") == REVISIT_MIME
            yield path, data_offset + offset, length, entry.get("digest"), is_revisit


def _entries(packages: Iterable[dict]) -> Iterator[tuple]:
    for package in packages:
        with _archive_error_context(package["path"]), _open(package["path"]) as file:
            yield from _iter_package_entries(package["path"], file)


class _RecordFetcher:
    """Reads records by byte range, using a read-ahead buffer to coalesce nearby reads."""

    def __init__(self, read_ahead_bytes: int):
        self._ahead = read_ahead_bytes
        self._opened = lru_cache(16)(_open)
        self._path, self._start, self._held = None, 0, b""

    def __call__(self, path: str, offset: int, length: int) -> Record:
        with _archive_error_context(path):
            if (
                path != self._path
                or not 0 <= offset - self._start <= len(self._held) - length
            ):
                file = self._opened(path)
                read_size = max(length, min(self._ahead, file.size() - offset))
                self._held = zip_directory.read_range(file, offset, read_size)
                self._path, self._start = path, offset
            buffer_offset = offset - self._start
            return parse_record(self._held[buffer_offset : buffer_offset + length])


def _fetch_records(entries: Iterable[dict]) -> Iterator[tuple]:
    fetch = _RecordFetcher(_READ_AHEAD_BYTES)
    fetch_original = lru_cache(4)(_RecordFetcher(0))
    for entry in entries:
        record = fetch(entry["path"], entry["offset"], entry["length"])
        record_type = record.headers.get("warc-type")
        refers_to = None
        payload = record.payload
        if record_type == "revisit":
            original = entry["original"] and fetch_original(**entry["original"])
            refers_to, payload = (
                (original.page_id, original.payload) if original else (None, None)
            )
        url = record.headers.get("warc-target-uri")
        yield entry["path"], entry[
            "offset"
        ], record_type, url, record.page_id, refers_to, payload


def _map_partitions(df: DataFrame, transform: Callable, schema_ddl: str) -> DataFrame:
    """Apply ``transform`` to each partition and emit its tuples in size-bounded Arrow batches."""
    schema = StructType.fromDDL(schema_ddl)
    row_type = pa.struct(to_arrow_schema(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in transform(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffer_bytes += sum(len(value) for value in row if isinstance(value, bytes))
            if len(buffer) >= _BATCH_ROWS or buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(process_partition, schema)


def read_index(packages: DataFrame) -> DataFrame:
    """Read the location and payload digest of each indexed record in the packages at ``path``."""
    paths = packages.select("path").dropna().distinct()
    return _map_partitions(
        paths.repartition(max(1, paths.count())), _entries, _INDEX_SCHEMA
    )


def read_records(packages: DataFrame, *, split_bytes: int = 16 << 20) -> DataFrame:
    """Read all indexed records from the packages at ``path``, about ``split_bytes`` per task.

    The columns are ``path``, ``offset``, ``record_type``, ``url``, ``page_id``, ``refers_to`` and
    ``payload``. A revisit takes its payload from a record with the same digest in any input
    package, with that record's page ID in ``refers_to``; both are null if there is no match.

    Null paths are ignored, duplicate paths are read once, and empty input returns no rows. A
    corrupt package fails the job with an :class:`ArchiveError` that includes its path.
    """
    entries = materialize_to_parquet(read_index(packages))
    is_revisit = col("is_revisit")
    # A null digest never matches, but keep its row so the join can detect whether it is a hot key.
    originals = materialize_to_parquet(
        entries.groupBy("digest")
        .agg(
            F.min(when(~is_revisit, struct("path", "offset", "length"))).alias(
                "original"
            ),
            count("*").alias("records"),
            bool_or(is_revisit).alias("is_revisited"),
        )
        .where(col("is_revisited") | col("digest").isNull())
    )
    [total_bytes] = entries.agg(F.sum("length")).first()
    num_partitions = max(
        entries.sparkSession.sparkContext.defaultParallelism,
        (total_bytes or 0) // split_bytes,
    )
    sorted_entries = (
        salted_join_by_count(entries, originals, "digest", "records", "left")
        .select(
            "path",
            "offset",
            "length",
            when(is_revisit, col("original")).alias("original"),
        )
        .repartition(num_partitions, "path", floor(col("offset") / (split_bytes / 8)))
        .sortWithinPartitions("path", "offset")
    )
    return _map_partitions(sorted_entries, _fetch_records, _RECORD_SCHEMA)
