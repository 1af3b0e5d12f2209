"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file is a row of records, each a header line and as many bytes as that line
declares.  Version 1 lines have five fields, version 2 lines ten; the file's first
record names the version.  Every record becomes a WARC record with an identifier,
date, type and digests made from its own content, so a task that runs again writes
the same bytes.  Of captures with equal payloads one keeps its payload and the
others refer to it.

Archives are gzip files with one member per record, each read and written in one
task and closed near ``ARCHIVE_BYTES``.  Defined results for unusual rows: an empty
payload is a payload like any other; a record cut off at the end of a file is read
as far as it goes; an archive without records gives none.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import shuffled, stored

ARCHIVE_BYTES = 8 << 20
_PIECE = 1 << 13
# Field names of a version 1 header line; version 2 has four more before the length and "result-code" after the type.
_V1 = ("uri", "ip", "date", "type", "length")
_V2 = ("uri", "ip", "date", "type", "result_code", "checksum", "location", "offset", "filename", "length")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def member(data: bytes) -> bytes:
    """``data`` as one gzip member."""
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def members(data: bytes) -> Iterator[bytes]:
    """The content of each gzip member in turn.

    The reader copies what follows a member in its input, so it gets small pieces.
    """
    at = 0
    while at < len(data):
        reader, parts = zlib.decompressobj(31), []
        while not reader.eof and at < len(data):
            piece = data[at:at + _PIECE]
            parts.append(reader.decompress(piece))
            at += len(piece) - len(reader.unused_data)
        yield b"".join(parts)


def write_archives(parts: DataFrame, path: str) -> None:
    """Write each row's ``content``, gzip members, as one file through Spark's own file commit.

    The text writer ends a row with a separator.  A gzip member of less than 16 MB ends
    with a zero byte, so that byte is taken from the row and written as the separator.
    """
    parts.select(F.expr("cast(substring(content, 1, length(content) - 1) as string)").alias("value")).write.option(
        "lineSep", "\0").option("maxRecordsPerFile", 1).text(path)


def packed(records: Iterable[bytes], first: bytes) -> Iterator[pa.RecordBatch]:
    """Archives of bounded size, each opened by ``first`` and closed by an empty member."""
    held, size = [], 0
    for record in records:
        held.append(member(record))
        size += len(held[-1])
        if size >= ARCHIVE_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join((member(first), *held, member(b"")))])], names=["content"])
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array([b"".join((member(first), *held, member(b"")))])], names=["content"])


def read_arc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, content) of every capture in an ARC file, version 1 or 2."""
    fields = _V1
    for part in members(data):
        at = 0
        while at < len(part):
            end = part.find(b"\n", at)
            if end < 0:
                return
            line = part[at:end].decode("utf-8", "replace").split(" ")
            if line == [""]:  # the newline after a record
                at = end + 1
                continue
            if line[0].startswith("filedesc:"):
                length = int(line[-1])
                fields = _V2 if part[end + 1:end + 3] == b"2 " else _V1
            else:
                head = dict(zip(fields, [" ".join(line[:len(line) - len(fields) + 1]), *line[len(line) - len(fields) + 1:]]))
                length = int(head["length"])
                yield head, part[end + 1:end + 1 + length]
            at = end + 1 + length


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """(header with its empty line, payload) of an HTTP response; other content is all payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    head, gap, body = content.partition(b"\r\n\r\n")
    return head + gap, body


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _identity(head: dict[str, str], content: bytes) -> str:
    name = " ".join((head["uri"], head["date"], digest(content)))
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _date(stamp: str) -> str:
    """ISO time from the 14 digits of a header line; old archives may leave out the seconds."""
    s = (stamp + "00000000000000")[:14]
    return f"{s[:4]}-{s[4:6]}-{s[6:8]}T{s[8:10]}:{s[10:12]}:{s[12:]}Z"


def _warc(fields: dict[str, str], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"


def _convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def records() -> Iterator[bytes]:
        for batch in batches:
            for data, revisits in zip(*batch.columns):
                originals = dict(revisits.as_py() or ())
                for head, content in read_arc(data.as_py()):
                    identity = _identity(head, content)
                    http, payload = split_http(content)
                    original = originals.get(identity)
                    kind = "revisit" if original else "response" if http else "resource"
                    block = http if original else content
                    fields = {"WARC-Type": kind, "WARC-Record-ID": identity, "WARC-Date": _date(head["date"]),
                              "WARC-Target-URI": head["uri"], "WARC-IP-Address": head["ip"],
                              "WARC-Payload-Digest": "sha1:" + digest(payload), "WARC-Block-Digest": "sha1:" + digest(block),
                              "Content-Type": "application/http; msgtype=response" if http else head["type"]}
                    if original:
                        fields |= {"WARC-Refers-To": original, "WARC-Profile": _REVISIT}
                    yield _warc(fields, block)
    info = _warc({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, 'warcinfo')}>",
                  "WARC-Date": _date("19700101"), "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")
    yield from packed(records(), info)


def _list_captures(order: str):
    key = order.lower().encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, data in zip(*batch.columns):
                rows = []
                for head, content in read_arc(data.as_py()):
                    http, payload = split_http(content)
                    rank = next((int(value) for name, _, value in (line.partition(b":") for line in http.split(b"\r\n"))
                                 if name.lower() == key), 0)
                    rows.append((path.as_py(), _identity(head, content), digest(payload), rank))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["path", "record", "digest", "rank"])
    return run


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, order: str = "X-Capture-Order") -> None:
    """Write the ARC files under ``arc_path`` as WARC files under ``warc_path``.

    Of captures with equal payloads the one with the largest number in the HTTP header
    ``order`` is the response (then the largest identifier); the others revisit it.
    """
    files = spark.read.format("binaryFile").load(arc_path).select("path", "content")
    listed = stored(files.mapInArrow(_list_captures(order), "path string, record string, digest string, rank long"))
    chosen = listed.groupBy("digest").agg(F.max(F.struct("rank", "record")).alias("best"), F.count("*").alias("n")).where("n > 1")
    revisits = listed.join(chosen, "digest").where("record != best.record").groupBy("path").agg(
        F.map_from_entries(F.collect_list(F.struct("record", "best.record"))).alias("revisits"))
    joined = shuffled(files).join(revisits, "path", "left").select("content", "revisits")
    write_archives(joined.mapInArrow(_convert, "content binary"), warc_path)


def read_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(named fields in lower case, block) of every record of a WARC file."""
    for part in members(data):
        at = 0
        while at < len(part):
            end = part.index(b"\r\n\r\n", at)
            lines = part[at:end].decode("utf-8", "replace").split("\r\n")[1:]
            fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
            length = int(fields["content-length"])
            yield fields, part[end + 4:end + 4 + length]
            at = end + 8 + length


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch.column(0):
            rows = []
            for fields, block in read_warc(data.as_py()):
                if fields["warc-type"] == "warcinfo":
                    continue
                http, payload = split_http(block)
                headers = {name.lower(): value.strip() for name, _, value in (
                    line.partition(":") for line in http.decode("utf-8", "replace").split("\r\n")[1:])}
                size = int(headers.get("content-length", len(payload))) if fields["warc-type"] == "revisit" else len(payload)
                rows.append((fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"), fields["warc-date"],
                             fields["warc-payload-digest"].removeprefix("sha1:"), size, fields.get("warc-refers-to"),
                             list(headers.items())))
            if rows:
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[k], pa.int64() if k == 5 else pa.string()) for k in range(7)]
                    + [pa.array(columns[7], pa.map_(pa.string(), pa.string()))],
                    names=["record_id", "record_type", "uri", "date", "payload_digest", "payload_bytes", "refers_to", "http"])


def list_warc(spark: SparkSession, warc_path: str) -> DataFrame:
    """One row per record: identifiers, type, date, payload digest and size, and HTTP headers."""
    return spark.read.format("binaryFile").load(warc_path).select("content").mapInArrow(
        _read, "record_id string, record_type string, uri string, date string, payload_digest string, payload_bytes long, "
               "refers_to string, http map<string,string>")
