"""Web archives: WARC records in Zstandard frames that share a dictionary.

An archive starts with a skippable frame that holds the dictionary, which may be compressed itself
or missing in archives of others; every record follows as a frame of its own, so a reader decodes
one record at a time.  Pages with equal payloads are
stored once: the others become ``revisit`` records that refer to the stored one.

Archives are written and read by the tasks themselves, as streams on the file system that holds
the shared folder.  A task that runs twice writes archives under new names, and the list of
archives holds those of the successful run only.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import ensure_checkpoint_dir, filesystem_uri, new_output_path

SKIPPABLE = 0x184D2A5D  # magic number of the skippable frame that holds the dictionary
COMPRESSED = b"\x28\xb5\x2f\xfd"  # magic number of Zstandard frames
DICTIONARY_BYTES = 32 * 1024
SAMPLE_RECORDS = 300
ARCHIVE_BYTES = 256 * 1024 * 1024
READ_BYTES = 32 * 1024
LEAST_REVISIT = 1000  # smaller payloads are always stored
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary, problem string"
_CHUNK = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n")
_RECORD_FIELDS = pa.schema(
    [("page_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
     ("payload_digest", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary()), ("problem", pa.string())]
)


def record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record: an HTTP response, or its header alone for a revisit."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id or ''}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body sent in chunks; a body without chunks, as some writers keep it, as it is."""
    parts, at = [], 0
    while found := _CHUNK.match(body, at):
        size = int(found[1], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[found.end() : found.end() + size])
        at = found.end() + size + 2
        if body[at - 2 : at] != b"\r\n":
            break
    return body


def matches_digest(digest: str, *payloads: bytes) -> bool:
    """Whether one of ``payloads`` has the labelled digest, in base 32 or hexadecimal; true for unknown algorithms."""
    algorithm, _, value = digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    found = [hashlib.new(algorithm, payload).digest() for payload in payloads]
    return any(value.lower() == x.hex() or value.upper().rstrip("=") == base64.b32encode(x).decode().rstrip("=") for x in found)


def sha1_hex(digest: str | None) -> str | None:
    """A labelled SHA-1 digest in hexadecimal; null for any other."""
    algorithm, _, value = (digest or "").partition(":")
    if algorithm.lower().replace("-", "") != "sha1":
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def parse_record(data: bytes) -> dict:
    """The fields of one record; raises ``ValueError`` for a wrong header, length or digest.

    The payload of an HTTP response is its body, that of any other record its whole block.  The
    length and digest of a response are checked if it has them and is neither cut nor a segment.
    """
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode()).split("\r\n")
    if not found or version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("no WARC header")
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"missing {', '.join(sorted(missing))}")
    length = int(fields["content-length"])
    if rest[length:] != b"\r\n\r\n":
        raise ValueError(f"the block does not have {length} bytes")
    payload, size, digest = rest[:length], None, fields.get("warc-payload-digest")
    revisit = fields["warc-type"] == "revisit"
    if fields["warc-type"] in ("response", "revisit") and payload.startswith(b"HTTP/"):
        http, body = (re.split(rb"\r?\n\r?\n", payload, maxsplit=1) + [b""])[:2]
        chunked = re.search(rb"(?im)^transfer-encoding:.*chunked", http)
        given = None if chunked else re.search(rb"(?im)^content-length:[ \t]*(\d+)", http)
        size, payload = int(given[1]) if given else None, unchunked(body) if chunked else body
        stored = None if revisit else hashlib.sha1(payload).hexdigest()
        if stored and not fields.keys() & {"warc-truncated", "warc-segment-number"}:
            if given and len(payload) != size:
                raise ValueError(f"the payload has {len(payload)} bytes, not {size}")
            if digest and sha1_hex(digest) != stored and not matches_digest(digest, payload, body):
                raise ValueError("the payload does not match its digest")
    else:
        stored = None if revisit else hashlib.sha1(payload).hexdigest()
    size, digest = (size, sha1_hex(digest)) if revisit else (len(payload), stored)
    name = lambda key: fields[key].removeprefix("<").removesuffix(">").removeprefix("urn:page:") or None if key in fields else None
    return {
        "page_id": name("warc-record-id"), "url": fields.get("warc-target-uri") or None, "record_type": fields["warc-type"],
        "payload_bytes": size, "payload_digest": digest, "refers_to": name("warc-refers-to"), "payload": None if revisit else payload, "problem": None,
    }


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for records like ``samples``; too few to train on serve as one themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=512, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


class ArchiveWriter:
    """One archive; its first records train the dictionary that all share."""

    def __init__(self, stream):
        self.stream, self.waiting, self.compressor, self.size, self.records = stream, [], None, 0, 0

    def add(self, data: bytes) -> None:
        self.records += 1
        if self.compressor:
            self._write(self.compressor.compress(data))
            return
        self.waiting.append(data)
        if len(self.waiting) == SAMPLE_RECORDS:
            self._start()

    def _write(self, data: bytes) -> None:
        self.stream.write(data)
        self.size += len(data)

    def _start(self) -> None:
        content = train_dictionary(self.waiting)
        self._write(struct.pack("<II", SKIPPABLE, len(content)) + content)
        self.compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(content), write_content_size=True)
        for data in self.waiting:
            self._write(self.compressor.compress(data))
        self.waiting = []

    def close(self) -> None:
        if self.waiting:
            self._start()
        self.stream.close()


def read_archive(stream) -> Iterator[bytes]:
    """The records of one archive, a frame at a time."""
    start = stream.read(8)
    magic, size = struct.unpack("<II", start)
    if magic == SKIPPABLE:
        content = stream.read(size)
        if content.startswith(COMPRESSED):
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        data = stream.read(READ_BYTES)
    elif start.startswith(COMPRESSED):
        decompressor, data = zstandard.ZstdDecompressor(), start + stream.read(READ_BYTES)
    else:
        raise ValueError("the archive starts with neither a dictionary nor a record")
    while data:
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                data = frame.unused_data or stream.read(READ_BYTES)
                break
            data = stream.read(READ_BYTES)
            if not data:
                raise ValueError("the archive ends within a record")
        yield b"".join(parts)


def stored_once(pages: DataFrame) -> DataFrame:
    """Pages (``page_id``, ``url``, ``html``) with the page that each refers to, null if stored."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = F.sha1(F.col("html").cast("binary"))
    groups = (
        rows.where(F.octet_length("html") >= LEAST_REVISIT)
        .groupBy(digest.alias("digest"))
        .agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
        .where("n > 1 and stored is not null")
    )
    joined = rows.withColumn("digest", digest).join(groups, "digest", "left")
    refers = F.when(~F.col("stored").eqNullSafe(F.col("page_id")), F.col("stored"))
    return joined.select(F.col("page_id").cast("string"), "url", "html", refers.cast("string").alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write pages to archives in ``folder``; returns their ``path`` and number of ``records``."""
    root = filesystem_uri(folder).rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = pyarrow.fs.FileSystem.from_uri(root)
        writer, path = None, ""
        done = lambda: pa.RecordBatch.from_pydict({"path": [path], "records": [writer.records]})
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                if writer and writer.size >= ARCHIVE_BYTES:
                    writer.close()
                    yield done()
                    writer = None
                if not writer:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    files.create_dir(base, recursive=True)
                    writer, path = ArchiveWriter(files.open_output_stream(f"{base}/{name}", compression=None)), f"{root}/{name}"
                writer.add(record(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py(), date))
        if writer:
            writer.close()
            yield done()

    ensure_checkpoint_dir(pages.sparkSession)
    return stored_once(pages).mapInArrow(write, "path string, records long").checkpoint()


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the archives listed in ``path``, checked against lengths and digests.

    A record that fails a check has the reason in ``problem`` and nothing else.  ``with_payload``
    false checks payloads without returning them.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for path in batch.column("path").to_pylist():
                files, name = pyarrow.fs.FileSystem.from_uri(path)
                with files.open_input_stream(name, compression=None) as stream:
                    for data in _or_problem(read_archive(stream)):
                        try:
                            row = parse_record(data) if isinstance(data, bytes) else {"problem": data}
                        except (ValueError, TypeError, KeyError) as wrong:
                            row = {"problem": str(wrong)}
                        size += len(row.get("payload") or b"") + 200
                        rows.append(row if with_payload else row | {"payload": None})
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, _RECORD_FIELDS)
                            rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_FIELDS)

    spread = archives.select("path").repartition(max(1, archives.count()))
    return spread.mapInArrow(read, RECORD)


def _or_problem(records: Iterator[bytes]) -> Iterator[bytes | str]:
    """The records, then the reason if the archive cannot be read to its end."""
    try:
        yield from records
    except (ValueError, struct.error, zstandard.ZstdError) as wrong:
        yield str(wrong) or type(wrong).__name__


def archived_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` to archives and read them back: one row for each page.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1), ``record_type``,
    ``refers_to``, ``problem``.  Of pages with equal payloads of 1,000 bytes or more the one
    with the largest id is stored.  Null html is an empty payload, a null url an empty address.
    A repeated row gives a record each time; rows that share the stored id are all stored.
    A page without an id is archived without one.  Other columns are ignored.  ``folder``
    defaults to a new one in the shared folder.
    """
    folder = folder or new_output_path(pages.sparkSession, "warc")
    kind = pages.schema["page_id"].dataType
    read = read_archives(write_archives(pages, folder), with_payload=False)
    return read.select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind), "problem"
    )
