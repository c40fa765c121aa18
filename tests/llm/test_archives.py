"""Tests for WACZ round trips and for reading externally written or corrupted packages."""

import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.llm.support import run_sql_definition, with_conflicting_columns
from tests.support import assert_rows, rows
from visitlens.llm.archives.reader import list_packages, read_records
from visitlens.llm.archives.records import parse_record
from visitlens.llm.archives.writer import archive_pages, write_packages
from visitlens.llm.archives.zip_directory import ArchiveError, members
from visitlens.llm.corpus import read_corpus_table

RESULT_COLUMNS = ("page_id", "record_type", "refers_to", "payload")


def make_pages_df(spark, records):
    return spark.createDataFrame(
        records, "page_id long, url string, html string"
    ).coalesce(2)


def read_zip_members(file: pa.NativeFile) -> dict[str, bytes]:
    return {member.name: b"".join(member.chunks(file)) for member in members(file)}


def make_external_record(record_type: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type:\r\n {record_type}\r\nContent-Type: application/http\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def write_external_package(
    path, entries: list[tuple[bytes, dict]], compression=zipfile.ZIP_STORED
) -> None:
    """Write a synthetic package with one plain WARC member per record and a compressed index."""
    index = [b"!meta 0 {}\n"]
    with zipfile.ZipFile(path, "w") as package:
        for i, (record, fields) in enumerate(entries):
            package.writestr(f"archive/{i}.warc", b"padding" + record, compression)
            location = {
                "filename": f"{i}.warc",
                "offset": "7",
                "length": str(len(record)),
            }
            index.append(
                f"test,example)/ 2020 {json.dumps(fields | location)}\n".encode()
            )
        compressed = b"".join(map(gzip.compress, index))
        package.writestr("indexes/index.cdx.gz", compressed, zipfile.ZIP_DEFLATED)


def test_sample_pages_with_duplicates_match_sql_and_python_references(
    spark, sample_dir, tmp_path
):
    pages = read_corpus_table(spark, sample_dir, "pages")
    pages = pages.union(
        pages.filter("page_id % 3 = 1").selectExpr("-page_id", "url", "html")
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    actual = archive_pages(spark, str(tmp_path)).toArrow()
    expected = run_sql_definition("archive_pages", pages=pages)
    assert (actual.schema.types, rows(actual)) == (
        expected.schema.types,
        rows(expected),
    )

    first_ids, reference_rows = {}, []
    for page_id, html in rows(pages.select("page_id", "html")):
        payload = (html or "").encode()
        first_id = (
            first_ids.setdefault(payload, page_id) if len(payload) >= 100 else page_id
        )
        fields = ("response", None) if first_id == page_id else ("revisit", first_id)
        reference_rows.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *fields)
        )
    assert rows(actual) == reference_rows


def test_edge_case_pages_round_trip_exactly_across_packages(spark, tmp_path):
    at_limit = "é" * 50
    below_limit = "x" * 99
    nested = "\r\n\r\nWARC/1.1\r\nPK\x05\x06\x00" * 150_000
    records = [
        (5, at_limit),
        (2, at_limit),
        (2, at_limit),
        (None, at_limit),
        (3, below_limit),
        (4, below_limit),
    ]
    records += [
        (6, None),
        (7, ""),
        (-8, nested),
        (9, nested),
        (None, "y" * 200),
        (None, "y" * 200),
    ]
    urls = [
        None,
        "",
        "http://[broken",
        "https://example.org/ü ?a=\r\nWARC-Type: revisit",
    ] * 3
    pages = make_pages_df(
        spark, [(n, url, html) for (n, html), url in zip(records, urls)]
    )
    output_dir = f"{tmp_path}/100% új"
    packages = write_packages(
        with_conflicting_columns(pages), output_dir, package_bytes=1
    )
    assert packages.count() == len(records)
    assert rows(list_packages(spark, output_dir)) == rows(packages)

    originals = {(5, at_limit): 2, (None, at_limit): 2, (9, nested): -8}
    expected = [
        (
            n,
            "revisit" if (n, html) in originals else "response",
            originals.get((n, html)),
            payload,
        )
        for n, html in records
        for payload in [(html or "").encode()]
    ]
    assert_rows(
        read_records(packages.union(packages)).select(*RESULT_COLUMNS), expected
    )


def test_package_is_valid_zip_with_resource_manifest(spark, tmp_path):
    write_packages(
        make_pages_df(spark, [(1, "https://www.example.org/a?b", "<p>")]), str(tmp_path)
    )
    [path] = tmp_path.glob("packages/*.wacz")
    with zipfile.ZipFile(path) as package:
        assert package.read("indexes/index.cdxj").startswith(
            b"org,example)/a?b 19700101000000 {"
        )
        assert gzip.decompress(package.read("archive/data.warc.gz")).endswith(
            b"<p>\r\n\r\n"
        )
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
            assert resource["hash"] == f"sha256:{digest}"


def test_empty_input_produces_no_packages_or_records(spark, out_dir):
    assert rows(read_records(write_packages(make_pages_df(spark, []), out_dir))) == []


def test_reads_external_package_with_chunked_encoding_and_dangling_revisit(
    spark, tmp_path
):
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    chunked += b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"
    revisit = make_external_record("revisit", b"")
    entries = [
        (revisit, {"mime": "warc/revisit", "digest": digest})
        for digest in ("one", "lost")
    ]
    entries.append((make_external_record("response", chunked), {"digest": "one"}))
    write_external_package(tmp_path / "crawl.wacz", entries)
    actual = read_records(list_packages(spark, str(tmp_path))).select(
        "record_type", "payload"
    )
    assert rows(actual) == [
        ("response", b"abc"),
        ("revisit", b"abc"),
        ("revisit", None),
    ]


def test_deflated_archive_member_raises_error_with_member_name(spark, tmp_path):
    entries = [(make_external_record("response", b""), {})]
    write_external_package(tmp_path / "packed.wacz", entries, zipfile.ZIP_DEFLATED)
    with pytest.raises(
        PythonException, match="packed.wacz: 0.warc is missing, or not stored"
    ):
        read_records(list_packages(spark, str(tmp_path)))


@pytest.mark.parametrize(
    "zip64_from", [zipfile.ZIP64_LIMIT, 10], ids=["classic", "zip64"]
)
def test_reads_members_written_by_zipfile(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    expected = {"ä/stored": b"s" * 50, "deflated": b"d" * 3_000_000, "empty": b""}
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.comment = b"PK\x05\x06 in a comment is not the end of the directory"
        for name, data in expected.items():
            package.writestr(name, data, zipfile.ZIP_DEFLATED * (name == "deflated"))
    assert read_zip_members(pa.BufferReader(buffer.getvalue())) == expected


class LargeOffsetFile(io.BytesIO):
    """In-memory tail of a simulated file that starts with 5 GiB of zeros."""

    SKIPPED = 5 << 30

    def tell(self) -> int:
        return self.SKIPPED + super().tell()

    def seek(self, position: int) -> int:
        return self.SKIPPED + super().seek(position - self.SKIPPED)

    def size(self) -> int:
        return self.SKIPPED + len(self.getvalue())

    def read_at(self, length: int, offset: int) -> bytes:
        self.seek(offset)
        return self.read(length)


def test_reads_zip64_members_beyond_4_gib_and_65535_entries():
    with zipfile.ZipFile(file := LargeOffsetFile(), "w") as package:
        for i in range(66_000):
            package.writestr(str(i), str(-i))
    *preceding, last = members(file)
    assert (len(preceding), b"".join(last.chunks(file))) == (65_999, b"-65999")


def test_corrupted_data_raises_archive_error():
    # The package and the records are corrupted on purpose.
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.writestr("name", b"content")
    for corrupt in (
        b"",
        buffer.getvalue()[:-1],
        buffer.getvalue().replace(b"content", b"contest"),
    ):
        with pytest.raises(ArchiveError):
            read_zip_members(pa.BufferReader(corrupt))
    record = make_external_record("response", b"0123456789")
    for corrupt in (record[1:], record[:-9], gzip.compress(record)[:-9]):
        with pytest.raises(ArchiveError):
            parse_record(corrupt)
