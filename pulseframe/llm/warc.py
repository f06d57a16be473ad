"""Web archives: writing crawls, normalising whole-file gzip archives, and reading by offset.

Some crawlers compress an archive as one gzip stream, so reading one record means inflating
all before it. The normaliser inflates such a file once, rewrites each record as a gzip member
of its own, and writes an index of offsets beside it, after which any record can be read alone.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.storage import Scratch, file_at, sized
from pulseframe.sources.tables import table_path

ARCHIVE_BYTES = 256 << 20
CHUNK = 1 << 20
MIN_REVISIT_BYTES = 100
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WRITTEN_AT = "1970-01-01T00:00:00Z"
GZIP = 16 + zlib.MAX_WBITS
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One archive record: a response with its payload, or a revisit that names an earlier response.

    A revisit keeps the response's HTTP headers, whose Content-Length tells the payload's size.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _urn(page_id),
        "WARC-Date": WRITTEN_AT,
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=~") if url else None,
        "WARC-Payload-Digest": f"sha256:{sha256(payload).hexdigest()}",
        "WARC-Refers-To": None if refers_to is None else _urn(refers_to),
        "WARC-Profile": None if refers_to is None else IDENTICAL,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs if name}


def inflated(source) -> Iterator[bytes]:
    """Chunks of a gzip file of one or more members, without holding the file."""
    member = zlib.decompressobj(GZIP)
    while data := source.read(CHUNK):
        while data:
            if out := member.decompress(data, CHUNK):
                yield out
            if member.eof:
                data, member = member.unused_data, zlib.decompressobj(GZIP)
            else:
                data = member.unconsumed_tail
    if out := member.flush():
        yield out


def records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Single records, with their closing blank lines, from the text of an archive."""
    held = bytearray()
    needed = 0
    for chunk in chunks:
        held += chunk
        while len(held) >= needed:
            end = held.find(b"\r\n\r\n")
            if end < 0:
                break
            needed = end + 8 + int(_headers(bytes(held[:end]))["content-length"])
            if len(held) < needed:
                break
            yield bytes(held[:needed])
            del held[:needed]
            needed = 0
    if held.strip():
        raise ValueError(f"archive ends inside a record, {len(held)} bytes are left")


def write_crawl(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """``(path)`` of archives, each one gzip stream, of all rows of ``pages(page_id, url, html, refers_to)``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = packer = None
        size = 0
        for batch in batches:
            columns = [batch.column(name) for name in ("page_id", "url", "html", "refers_to")]
            for row in zip(*columns):
                page_id, url, html, refers_to = (value.as_py() for value in row)
                if out is None:
                    path = f"{folder}/{uuid4().hex}.warc.gz"
                    files, plain = file_at(path)
                    files.create_dir(plain.rsplit("/", 1)[0], recursive=True)
                    out, packer, size = files.open_output_stream(plain, compression=None), zlib.compressobj(4, wbits=GZIP), 0
                text = record(page_id, url, (html or "").encode("utf-8", "surrogatepass"), refers_to)
                out.write(packer.compress(text))
                size += len(text)
                if size >= archive_bytes:
                    out.write(packer.flush())
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])
        if out is not None:
            out.write(packer.flush())
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string")


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """``(path, index_path, n_records)`` of the rewritten copy of every archive of ``archives(path)``.

    The index has one JSON line per record: offset, length, record id and type.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for old in batch.column("path").to_pylist():
                path = f"{folder}/{uuid4().hex}.warc.gz"
                files, plain = file_at(path)
                files.create_dir(plain.rsplit("/", 1)[0], recursive=True)
                source, place = file_at(old)
                offset = count = 0
                with (
                    source.open_input_stream(place, compression=None) as stream,
                    files.open_output_stream(plain, compression=None) as out,
                    files.open_output_stream(plain + ".idx", compression=None) as index,
                ):
                    for text in records(inflated(stream)):
                        packer = zlib.compressobj(4, wbits=GZIP)
                        member = packer.compress(text) + packer.flush()
                        headers = _headers(text[: text.index(b"\r\n\r\n")])
                        line = [offset, len(member), headers["warc-record-id"], headers["warc-type"]]
                        out.write(member)
                        index.write(json.dumps(line).encode() + b"\n")
                        offset, count = offset + len(member), count + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([path + ".idx"]), pa.array([count])], ["path", "index_path", "n_records"]
                )

    return archives.select("path").mapInArrow(rewrite, "path string, index_path string, n_records long")


def parse_record(text: bytes) -> tuple[int | None, int, str, str, int | None]:
    """Page, payload size and digest, type and referred page of a record, its payload checked if it has one."""
    end = text.index(b"\r\n\r\n")
    headers = _headers(text[:end])
    block = text[end + 4 : end + 4 + int(headers["content-length"])]
    http_end = block.index(b"\r\n\r\n")
    size = int(_headers(block[:http_end])["content-length"])
    digest = headers["warc-payload-digest"].removeprefix("sha256:")
    if headers["warc-type"] == "response":
        payload = block[http_end + 4 :]
        if len(payload) != size or sha256(payload).hexdigest() != digest:
            raise ValueError(f"payload of {headers['warc-record-id']} is damaged")
    return _page(headers["warc-record-id"]), size, digest, headers["warc-type"], _page(headers.get("warc-refers-to"))


def read_records(archives: DataFrame) -> DataFrame:
    """One row per record of normalised ``archives(path, index_path)``, each read at its indexed offset."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        names = [field.split()[0] for field in RECORD.split(", ")]
        for batch in batches:
            for path, index_path in zip(*(batch.column(name).to_pylist() for name in ("path", "index_path"))):
                files, plain = file_at(path)
                with files.open_input_stream(file_at(index_path)[1], compression=None) as stream:
                    entries = [json.loads(line) for line in stream.read().splitlines()]
                with files.open_input_file(plain) as source:
                    rows = [
                        parse_record(zlib.decompress(source.read_at(length, offset), GZIP))
                        for offset, length, *_ in entries
                    ]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return archives.select("path", "index_path").mapInArrow(read, RECORD)


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``pages`` with ``refers_to``: the smallest page with the same payload, if it is another one.

    Payloads under ``min_bytes`` and rows with a null id never refer to another page. Rows that share
    an id are judged by their own payload each.
    """
    pages = pages.withColumn("digest", F.when(F.octet_length("html") >= min_bytes, F.sha2("html", 256)))
    digests = pages.filter("digest IS NOT NULL").select("page_id", "digest")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    again = (
        digests.join(firsts.filter("last > refers_to").drop("last"), "digest")
        .filter("page_id > refers_to")
        .select("page_id", "digest", "refers_to")
        .distinct()
    )
    return pages.drop("refers_to").join(sized(again), ["page_id", "digest"], "left").drop("digest")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive every row of ``pages(page_id, url, html)``, normalise the archives and read them back.

    A null html is an empty payload. Repeated rows are archived as often as they occur.
    """
    scratch = Scratch(pages.sparkSession, "archives")
    marked = with_revisits(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html"))
    crawl = scratch.keep(write_crawl(marked, scratch.folder("crawl")), "crawl-list")
    tasks = max(1, crawl.count())
    archives = scratch.keep(normalise(crawl.repartition(tasks), scratch.folder("archives")), "archive-list")
    return read_records(archives.repartition(tasks))


def run_archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, digest and record type of every page as read back from its archive."""
    return archive_pages(spark.read.parquet(table_path(tables_dir, "pages")))
