"""Writing WARC archives of web pages, and reading archives back even where they are damaged.

Writing: each page becomes one record in a gzip member of its own. Pages whose
payload another page with a smaller id has too become ``revisit`` records that refer
to it and carry no payload. A task writes its archives itself, under a name of its
own; only the archives that the written list names count, so a task that was
repeated leaves nothing behind that readers would see.

Reading: a record must have a version line, well-formed headers, its full length, the
closing blank lines and, if given, the right payload digest. A compressed member must
also end with the right checksum. Where a check fails, the reader searches for the
next gzip member or version line at which a whole valid record begins, goes on there,
and reports the bytes between as a gap with the reason.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import materialize, prepare_workers, read_table, work_path

MIN_SHARED_BYTES = 100
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20
END = b"\r\n\r\n"
GZIP = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
CANDIDATE = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "urn:page:"


def open_storage(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system and the path in it of a local path or a URI such as file:, hdfs: or s3:."""
    if re.match(r"\w+:", path):
        return pafs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
    return pafs.LocalFileSystem(), path


# --- writing ---------------------------------------------------------------------------------


def record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    """One page as a WARC record; with ``refers_to`` a revisit, whose HTTP headers still state the size."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    # Control characters would end the header line.
    uri = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "")
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{PAGE_ID}{'' if page_id is None else page_id}>", f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <{PAGE_ID}{refers_to}>"]
    return "\r\n".join(headers).encode("utf-8", "replace") + END + block + END


def with_record_types(pages: DataFrame) -> DataFrame:
    """(page_id, url, payload, size, digest, refers_to): the last one set for pages that repeat an earlier payload."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("size"), F.sha2("payload", 256).alias("digest"))
    firsts = materialize(
        rows.where(F.col("size") >= MIN_SHARED_BYTES).groupBy("digest")
        .agg(F.min("page_id").alias("first_page"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "shared-payloads")
    refers = F.when(F.col("page_id") != F.col("first_page"), F.col("first_page"))
    return rows.join(firsts, "digest", "left").withColumn("refers_to", refers).drop("first_page")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) below ``folder``; returns (path, records) of the archives.

    ``folder`` must be storage that all executors reach. A NULL html is an empty
    payload. Archives are closed at about 256 MB.
    """
    prepare_workers(pages.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, root = open_storage(folder)
        storage.create_dir(root, recursive=True)
        out = name = None
        count = size = 0
        for batch in batches:
            columns = (batch[c] for c in ("page_id", "url", "payload", "size", "digest", "refers_to"))
            for page_id, url, payload, length, digest, refers_to in zip(*columns):
                if out is None:
                    name, count, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = storage.open_output_stream(posixpath.join(root, name), compression=None)
                whole = record(None if pd.isna(page_id) else int(page_id), url, payload.encode("utf-8", "replace"), length,
                               digest, None if pd.isna(refers_to) else int(refers_to))
                packer = zlib.compressobj(5, wbits=31)
                member = packer.compress(whole) + packer.flush()
                out.write(member)
                count, size = count + 1, size + len(member)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [count]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [count]})

    rows = with_record_types(pages)
    # As strings, since pandas would turn long columns with NULLs into doubles.
    rows = rows.withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    return materialize(rows.mapInPandas(write, "path string, records long"), "archives")


# --- reading ---------------------------------------------------------------------------------


class Damaged(ValueError):
    """What failed at one place of an archive."""


@dataclass
class Entry:
    """A record of an archive, or a gap if ``problem`` is set."""

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    http_length: int | None = None
    problem: str | None = None


class Window:
    """Random access to a file through one buffer of bounded size."""

    def __init__(self, source, size: int):
        self.source, self.size, self.start, self.data = source, size, 0, b""

    def read(self, at: int, count: int) -> bytes:
        count = max(0, min(count, self.size - at))
        if at < self.start or at + count > self.start + len(self.data):
            self.source.seek(at)
            self.start, self.data = at, self.source.read(max(count, READ_BYTES))
        return self.data[at - self.start:at - self.start + count]


def parse_record(data: bytes, at: int = 0) -> tuple[Entry, int] | int:
    """(record, end) of the record at ``at``, or how many bytes ``data`` must have for it to be whole."""
    if not VERSION.match(data, at):
        raise Damaged("no version line")
    head_end = data.find(END, at)
    if head_end < 0:
        # Headers may have any length, but what no header line can be is not worth reading on for.
        if any(b":" not in line for line in data[at:].split(b"\r\n")[1:-1]):
            raise Damaged("malformed header")
        return at + 2 * (len(data) - at)
    headers = {}
    for line in data[at:head_end].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            raise Damaged("malformed header")
        headers[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    if not re.fullmatch(r"[0-9]{1,18}", headers.get("content-length", ""), re.ASCII):
        raise Damaged("no valid length")
    start = head_end + len(END)
    stop = start + int(headers["content-length"])
    if len(data) < stop + len(END):
        return stop + len(END)
    if data[stop:stop + len(END)] != END:
        raise Damaged("record without end")
    block, http_length = data[start:stop], None
    if headers.get("content-type", "").startswith("application/http"):
        http, _, block = block.partition(END)
        stated = re.search(rb"(?im)^content-length:[ \t]*([0-9]{1,18})\r?$", http)
        http_length = int(stated[1]) if stated else None
    digest = headers.get("warc-payload-digest", "")
    if digest.startswith("sha256:") and headers.get("warc-type") != "revisit":
        if hashlib.sha256(block).hexdigest() != digest.removeprefix("sha256:").lower():
            raise Damaged("payload digest differs")
    return Entry(0, 0, headers, block, http_length), stop + len(END)


def _member(window: Window, at: int) -> tuple[list[Entry], int]:
    """The records of the gzip member at ``at`` and the member's end."""
    unpack, parts, end = zlib.decompressobj(wbits=31), [], at
    while not unpack.eof:
        chunk = window.read(end, 1 << 16)
        if not chunk:
            raise Damaged("member cut short")
        try:
            parts.append(unpack.decompress(chunk))
        except zlib.error as error:
            raise Damaged("damaged member") from error
        end += len(chunk) - len(unpack.unused_data)
        if len(parts) == 1 and not b"WARC/1.".startswith(parts[0][:7]):
            raise Damaged("member without a record")
    data, entries, position = b"".join(parts), [], 0
    while position < len(data):
        parsed = parse_record(data, position)
        if isinstance(parsed, int):
            raise Damaged("record cut short")
        entry, position = parsed
        entries.append(entry)
    if not entries:
        raise Damaged("member without a record")
    return entries, end


def _plain(window: Window, at: int) -> tuple[list[Entry], int]:
    """The uncompressed record at ``at`` and its end."""
    left, needed = window.size - at, 1 << 12
    while True:
        data = window.read(at, needed)
        parsed = parse_record(data)
        if not isinstance(parsed, int):
            return [parsed[0]], at + parsed[1]
        # A stated length beyond the end of the archive is not worth reading on for.
        if len(data) >= left or parsed > left and END in data:
            raise Damaged("record cut short")
        needed = min(parsed, left)


def salvage(source, size: int) -> Iterator[Entry]:
    """All valid records of a seekable archive of ``size`` bytes in order, with the gaps between them."""
    window = Window(source, size)
    at, gap_start, reason = 0, None, ""
    while at < size:
        try:
            entries, end = (_member if window.read(at, 3) == GZIP else _plain)(window, at)
        except Damaged as problem:
            if gap_start is None:
                gap_start, reason = at, str(problem)
            at += 1
            while at < size:  # on to the next place where a record may begin
                data = window.read(at, READ_BYTES)
                place = CANDIDATE.search(data)
                if place:
                    at += place.start()
                    break
                at += len(data) if at + len(data) >= size else max(1, len(data) - 10)
            continue
        if gap_start is not None:
            yield Entry(gap_start, at - gap_start, problem=reason)
            gap_start = None
        for entry in entries:
            entry.offset, entry.length = at, end - at
            yield entry
        at = end
    if gap_start is not None:
        yield Entry(gap_start, size - gap_start, problem=reason)


READ_SCHEMA = ("path string, offset long, length long, problem string, record_type string, record_id string, refers_to string, "
               "target_uri string, payload_digest string, payload_bytes long, payload binary")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record and per gap of the archives named in the column ``path``.

    A gap has a ``problem``, its ``offset`` and its ``length``, and NULL elsewhere.
    For revisits payload_bytes is the size that the HTTP headers state and payload
    is empty. An empty archive gives no row.
    """
    prepare_workers(archives.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in READ_SCHEMA.split(", ")]
        for path in (path for batch in batches for path in batch["path"]):
            storage, inner = open_storage(path)
            rows, held = [], 0
            with storage.open_input_file(inner) as source:
                for entry in salvage(source, source.size()):
                    h, whole = entry.headers, entry.problem is None
                    revisit = h.get("warc-type") == "revisit"
                    rows.append((
                        path, entry.offset, entry.length, entry.problem, h.get("warc-type"), h.get("warc-record-id"),
                        h.get("warc-refers-to"), h.get("warc-target-uri"), h.get("warc-payload-digest"),
                        (str(entry.http_length) if revisit and entry.http_length is not None else str(len(entry.payload))) if whole else None,
                        entry.payload if whole else None))
                    held += len(entry.payload)
                    if held >= READ_BYTES or len(rows) >= 10_000:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=names)

    count = max(1, archives.count())
    return archives.select("path").repartition(count, "path").mapInPandas(read, READ_SCHEMA.replace("payload_bytes long", "payload_bytes string")).withColumn(
        "payload_bytes", F.col("payload_bytes").cast("long"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole ``pages`` table, read the archives back, and list what they hold.

    Gaps, if any, are written as a table beside the archives.
    """
    target = work_path(spark, "warc")
    found = read_archives(write_archives(read_table(spark, folder, "pages"), target)).drop("payload")
    found = materialize(found, "archive-records")
    found.where("problem is not null").select("path", "offset", "length", "problem").write.parquet(f"{target}/gaps")

    def page(name: str) -> F.Column:
        return F.regexp_extract(name, f"{PAGE_ID}(-?[0-9]+)", 1)

    number = lambda name: F.when(page(name) != "", page(name).cast("long"))
    return found.where("problem is null").select(
        number("record_id").alias("page_id"), "payload_bytes",
        F.regexp_replace("payload_digest", "^sha256:", "").alias("payload_digest"), "record_type", number("refers_to").alias("refers_to"))
