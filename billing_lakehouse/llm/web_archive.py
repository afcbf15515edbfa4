"""Write web pages to compressed WARC archives and read such archives back.

An archive is a ``.warc.zst`` file: a skippable frame with a Zstandard dictionary, then one frame per
record, compressed with it. Empty skippable frames may lie between records. Spark itself writes and lists the
files, so archives may lie wherever Spark can write.
"""

from __future__ import annotations

import hashlib
import struct
from base64 import b16encode, b32decode, b32encode
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .places import placed_in_groups

#: Skippable frames begin with one of 16 numbers; the last but two marks a dictionary.
_SKIPPABLE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY = 0x184D2A5D
#: An empty skippable frame, which Spark's text writer puts behind every record.
_SEPARATOR = struct.pack("<II", _SKIPPABLE[0], 0).decode()

#: Bytes of the first records that an archive's dictionary is made from, and the dictionary's size.
_SAMPLE_BYTES, _DICTIONARY_BYTES = 1 << 20, 1 << 15
#: Bytes of an archive that are decompressed at a time at first.
_STEP = 1 << 14

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")

RECORD_SCHEMA = ("archive string, offset long, record_id string, record_type string, url string, date string, "
                 "refers_to string, payload_digest string, payload_bytes long, payload binary, problem string")


def _sha1(data: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def _header_text(value: str) -> str:
    """``value`` fit for one header line: white space and control characters are percent-encoded."""
    return "".join(quote(c) if c.isspace() or not c.isprintable() else c for c in value)


def _record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>",
               "WARC-Date": date, "WARC-Target-URI": None if url is None else _header_text(url),
               "WARC-Payload-Digest": _sha1(payload), "WARC-Block-Digest": _sha1(block),
               "WARC-Profile": _REVISIT if refers_to else None,
               "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
               "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like ``samples``, or none if they are too few or too different."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return None


def _frames(date: str):
    """One archive per task: the dictionary's frame first, then a frame per record."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("record_id", "url", "payload", "refers_to")
        records = (_record(i, url, payload, refers_to, date) for batch in batches
                   for i, url, payload, refers_to in zip(*(batch[n].to_pylist() for n in names)))
        first: list[bytes] = []
        size = 0
        for record in records:
            first.append(record)
            size += len(record)
            if size >= _SAMPLE_BYTES:
                break
        if not first:
            return
        shared = _dictionary(first)
        frames: list[bytes] = []
        if shared:
            raw = shared.as_bytes()
            frames.append(struct.pack("<II", _DICTIONARY, len(raw)) + raw)
        compressor = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True)
        size = 0
        for part in (first, records):
            for record in part:
                frames.append(compressor.compress(record))
                size += len(frames[-1])
                if size >= _SAMPLE_BYTES:
                    yield pa.RecordBatch.from_pydict({"frame": pa.array(frames, pa.binary())})
                    frames, size = [], 0
        if frames:
            yield pa.RecordBatch.from_pydict({"frame": pa.array(frames, pa.binary())})
    return write


def with_revisits(pages: DataFrame, least_bytes: int = 1000, archive_bytes: int = 1 << 26) -> DataFrame:
    """Add ``refers_to`` to ``(page_id, payload)`` rows: the largest id with an equal payload, if it is another.

    Payloads shorter than ``least_bytes`` refer to none, and neither do rows without ``page_id``. Payloads
    are told apart by SHA-256. Only ids and digests are grouped. Payloads are moved once, by ``page_id``,
    into partitions of about ``archive_bytes``, each of which can become one archive.
    """
    long = pages.where(F.octet_length("payload") >= least_bytes).where("page_id is not null")
    digests = long.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"))
    revisits = (placed_in_groups(digests, ["digest"], ["page_id"]).where(F.col("page_id") < F.col("group_last.page_id"))
                .select("page_id", F.struct("digest", F.col("group_last.page_id").alias("refers_to")).alias("revisit")))
    # Repeated ids may have several payloads, so each id has a list; most have no entry or one.
    revisits = revisits.groupBy("page_id").agg(F.collect_set("revisit").alias("revisits"))
    own = F.unhex(F.sha2("payload", 256))
    match = F.filter("revisits", lambda r: r["digest"] == own)
    total = pages.agg(F.sum(F.octet_length("payload"))).first()[0] or 0
    return (pages.repartition(total // archive_bytes + 1, "page_id").join(revisits, "page_id", "left")
            .withColumn("refers_to", F.when(F.col("revisits").isNotNull(), F.get(match, F.lit(0))["refers_to"]))
            .drop("revisits"))


def write_archives(records: DataFrame, folder: str, date: str) -> None:
    """Write ``(record_id, url, payload, refers_to)`` rows to new archives in ``folder``, one per partition.

    A record with ``refers_to``, another record's id, becomes a revisit and leaves its payload out. A null payload is
    empty and a null url is left out. ``date`` is every record's capture time.
    One task reads an archive whole, so partitions should not be much larger than :func:`with_revisits` makes them.
    """
    records = records.select("record_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"), "refers_to")
    (records.mapInArrow(_frames(date), "frame binary")
     .select(F.col("frame").cast("string")).write.option("lineSep", _SEPARATOR).text(folder))


def _next_frame(data: memoryview, at: int, decompressor: zstandard.ZstdDecompressor) -> tuple[bytes, int]:
    """The content of the frame at ``at``, and where the next one begins."""
    frame, parts, step = decompressor.decompressobj(), [], _STEP
    while not frame.eof:
        if at >= len(data):
            raise ValueError("the archive ends within a record")
        fed = data[at:at + step]
        parts.append(frame.decompress(fed))
        at += len(fed)
        step *= 2
    return b"".join(parts), at - len(frame.unused_data)


def _headers(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    fields = (line.partition(":") for line in lines.decode().split("\r\n"))
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _parse(record: bytes) -> dict[str, object]:
    """The fields of one WARC record; raises ``ValueError`` if it is not well formed."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    if not found or version not in (b"WARC/1.0", b"WARC/1.1"):
        raise ValueError("no WARC header")
    headers = _headers(lines)
    missing = [name for name in _REQUIRED if not headers.get(name)]
    if missing:
        raise ValueError(f"header without {missing[0]}")
    length = headers["content-length"]
    if not length.isdecimal() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError("length differs from Content-Length")
    block = rest[:-4]
    if headers.get("warc-block-digest", _sha1(block)) != _sha1(block):
        raise ValueError("block differs from its digest")
    kind, payload, size = headers["warc-type"], block, len(block)
    digest = headers.get("warc-payload-digest")
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = _headers(http.partition(b"\r\n")[2]).get("content-length", "")
        size = int(stated) if kind == "revisit" and stated.isdecimal() else len(payload)
        if kind != "revisit" and stated.isdecimal() and int(stated) != size:
            raise ValueError("payload differs from its length")
    if kind == "revisit":
        payload = None
    elif digest and digest != _sha1(payload):
        raise ValueError("payload differs from its digest")
    return {"record_id": headers["warc-record-id"].strip("<>"), "record_type": kind, "url": headers.get("warc-target-uri"),
            "date": headers["warc-date"], "refers_to": headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None,
            "payload_digest": b16encode(b32decode(digest[5:])).decode().lower() if digest and digest.startswith("sha1:") else None,
            "payload_bytes": size, "payload": payload}


def _records(archive: str, content: bytes) -> Iterator[dict[str, object]]:
    """Every record of an archive. One that is not well formed has a ``problem`` instead of its fields."""
    data, at, decompressor = memoryview(content), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        row: dict[str, object] = {"archive": archive, "offset": at}
        try:
            if len(data) - at >= 8 and (magic := struct.unpack_from("<I", data, at)[0]) in _SKIPPABLE:
                end = at + 8 + struct.unpack_from("<I", data, at + 4)[0]
                if at == 0 and magic == _DICTIONARY:
                    raw = bytes(data[8:end])
                    if raw[:4] == zstandard.FRAME_HEADER:  # the dictionary may be compressed itself
                        raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
                    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw))
                at = end
                continue
            record, at = _next_frame(data, at, decompressor)
        except (ValueError, zstandard.ZstdError) as error:
            yield row | {"problem": f"unreadable from here on: {error}"}
            return
        try:
            row |= _parse(record)
        except ValueError as error:
            row["problem"] = str(error)
        yield row


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(n, types[field.split()[1]]) for n, field in zip(names, RECORD_SCHEMA.split(", "))])
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows: list[dict[str, object]] = []
            size = 0
            for row in _records(path.as_py(), content.as_buffer()):
                rows.append(row)
                size += len(row.get("payload") or b"")
                if size >= _SAMPLE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, as :data:`RECORD_SCHEMA`.

    A record's headers, its lengths and its SHA-1 digests are checked. A record that fails has ``problem``
    set and no other fields but ``archive`` and ``offset``; so has the rest of an archive whose compressed data
    are damaged. ``payload_digest`` is lower-case hex; a revisit has no ``payload``, but the
    digest and length of the one it refers to. One task reads an archive whole.
    """
    return (spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "content")
            .mapInArrow(_read, RECORD_SCHEMA))
