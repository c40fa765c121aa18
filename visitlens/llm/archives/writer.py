"""Write pages to ZIP-packaged web archives with payload deduplication."""

import hashlib
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5
from zipfile import ZipFile, ZipInfo

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    length,
    lit,
    sha2,
    struct,
    when,
)

from visitlens.llm.archives import records
from visitlens.llm.archives.reader import read_records
from visitlens.llm.archives.zip_directory import locate
from visitlens.llm.corpus import read_corpus_table
from visitlens.operators.joins import salted_join_by_count
from visitlens.sources import files
from visitlens.sources.workspace import materialize_to_parquet, resolve_output_dir

DEFAULT_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)

_WARC_FILENAME = "data.warc.gz"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_PACKAGE_RECORDS = (
    100_000  # capped because each package's index is sorted in memory
)


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id} {url} {digest}').urn}>"


def _add_member(package: ZipFile, name: str, chunks: Iterable[bytes]) -> dict:
    """Write an uncompressed ZIP member and return its resource entry for ``datapackage.json``."""
    digest, size = hashlib.sha256(), 0
    with package.open(ZipInfo(name), "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    metadata = {"hash": f"sha256:{digest.hexdigest()}", "bytes": size}
    return {"name": name.rpartition("/")[2], "path": name, **metadata}


@dataclass(frozen=True)
class _PackageWriter:
    """Writes a partition's pages to uniquely named packages, so task attempts never collide."""

    folder: str
    captured: datetime
    package_bytes: int
    level: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[i : i + 64] for batch in batches for i in range(0, len(batch), 64)
        )
        pages = (page for batch_slice in slices for page in batch_slice.to_pylist())
        for first_page in pages:
            yield pa.record_batch(
                {"path": [self._write_package(chain([first_page], pages))]}
            )

    def _write_package(self, pages: Iterator[dict]) -> str:
        uri = f"{self.folder}/{uuid4().hex}.wacz"
        index = []
        fs, path = locate(uri)
        fs.create_dir(path.rpartition("/")[0])
        stream = fs.open_output_stream(path, buffer_size=1 << 20)
        with stream, ZipFile(stream, "w") as package:
            resources = [
                _add_member(
                    package,
                    f"archive/{_WARC_FILENAME}",
                    self._fill_archive(pages, index),
                ),
                _add_member(package, "indexes/index.cdxj", sorted(index)),
                _add_member(package, "pages/pages.jsonl", self._page_list(index)),
            ]
            metadata = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "resources": resources,
            }
            _add_member(package, "datapackage.json", [json.dumps(metadata).encode()])
        return uri

    @property
    def _date(self) -> str:
        return f"{self.captured:%Y-%m-%dT%H:%M:%SZ}"

    def _page_list(self, index: list[bytes]) -> Iterator[bytes]:
        """Yield the lines of ``pages.jsonl``, which lists entry point URLs for archive viewers."""
        urls = filter(None, (records.parse_index_line(line)["url"] for line in index))
        entries = ({"url": url, "ts": self._date} for url in urls)
        for entry in chain([{"format": "json-pages-1.0", "id": "pages"}], entries):
            yield f"{json.dumps(entry)}\n".encode()

    def _fill_archive(
        self, pages: Iterator[dict], index: list[bytes]
    ) -> Iterator[bytes]:
        """Yield WARC records until the package is full, appending their CDXJ lines to ``index``."""
        offset = 0
        timestamp = f"{self.captured:%Y%m%d%H%M%S}"
        for page in pages:
            url = page["url"] and quote(page["url"], safe=punctuation)
            record = self._record(page, url)
            entry = {
                "mime": records.REVISIT_MIME if page["original"] else "text/html",
                "digest": f"sha256:{page['digest']}",
                "filename": _WARC_FILENAME,
                "offset": offset,
                "length": len(record),
            }
            index.append(records.format_index_line(url, timestamp, entry))
            yield record
            offset += len(record)
            if offset >= self.package_bytes or len(index) >= _MAX_PACKAGE_RECORDS:
                return

    def _record(self, page: dict, url: str | None) -> bytes:
        original = page["original"]
        digest = page["digest"]
        headers = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest),
            "WARC-Date": self._date,
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": f"sha256:{digest}",
            "WARC-Profile": original and _REVISIT_PROFILE,
            "WARC-Refers-To": original and _record_id(**original, digest=digest),
            records.PAGE_ID_HEADER: page["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        return records.format_record(
            headers, _HTTP_HEAD + (page["payload"] or b""), self.level
        )


def write_packages(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    captured: datetime = DEFAULT_CAPTURE_TIME,
    package_bytes: int = 1 << 30,
    gzip_level: int = 1,
) -> DataFrame:
    """Archive ``(page_id, url, html)`` rows in a new folder, and return each package's ``path``.

    The payload is the full UTF-8 encoded HTML, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest ID is written as a response
    record and the others as revisit records that refer to it.

    The paths are also saved to a ``manifest`` table in the folder. Use it to read the packages: a
    lost executor can leave orphaned files, but the manifest lists only successful tasks' output.

    Every row produces a record, so duplicate rows produce identical records. A row with a null ID
    is never a revisit target. Null URLs are omitted, and spaces, control characters and non-ASCII
    characters in URLs are percent-encoded. Other columns are ignored, and empty input produces no
    packages.
    """
    spark = pages.sparkSession
    payload = coalesce("html", lit("")).cast("binary")
    digest = sha2(payload, 256).alias("digest")
    hashed = pages.select("page_id", "url", payload.alias("payload"), digest)
    page_ref = when(col("page_id").isNotNull(), struct("page_id", "url"))
    duplicates = materialize_to_parquet(
        hashed.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(page_ref).alias("original"), count("*").alias("pages"))
        .filter(col("pages") > 1)
    )
    is_revisit = col("original").isNotNull() & ~equal_null(
        "page_id", "original.page_id"
    )
    deduplicated = salted_join_by_count(
        hashed, duplicates, "digest", "pages", "left"
    ).withColumns(
        {
            "original": when(is_revisit, col("original")),
            "payload": when(~is_revisit, col("payload")),
        }
    )
    folder = files.qualify_path(spark, folder)
    writer = _PackageWriter(
        f"{folder}/packages", captured.astimezone(UTC), package_bytes, gzip_level
    )
    deduplicated.mapInArrow(writer, "path string").write.parquet(f"{folder}/manifest")
    return spark.read.schema("path string").parquet(f"{folder}/manifest")


def archive_pages(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages, then read them back and report each payload's size and digest."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return read_records(
        write_packages(pages, resolve_output_dir(spark, out_dir))
    ).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
