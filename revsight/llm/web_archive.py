"""Web archives packaged in ZIP files: writing, and reading by byte range.

A package holds, stored without compression, an archive of WARC records (each
compressed on its own) and an index of them. A reader therefore needs no
extraction: it finds the members through the ZIP's central directory, reads
the index, and fetches any group of records by its byte range, which is how
the work is dealt out to executors. Both ZIP and ZIP64 directories are read.

Pages with the same payload are stored once; the others are revisit records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.llm.tables import corpus_table, staged
from revsight.session import scratch_path

ARCHIVES, ARCHIVE, INDEX = "archive/", "data.warc.gz", "indexes/index.cdxj"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, record_type string, payload_digest string, payload_bytes long, refers_to string, target_uri string"
#: Bytes of archives that one task reads.
TASK_BYTES = 32 << 20


def open_store(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a URI that executors can reach."""
    if uri.startswith(("s3a://", "s3n://")):
        uri = "s3://" + uri.split("://", 1)[1]
    elif uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return pafs.FileSystem.from_uri(uri)


# ---------------------------------------------------------------- records

def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One response record, or a revisit record that names the page with the same payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    target = "".join(c for c in url or "" if c > " ") or f"urn:page:{page_id}"
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Target-URI: {target}",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}, rest


def parse_record(data: bytes) -> dict:
    """The fields of ``RECORD`` and the ``payload`` (None for revisits) of one uncompressed record.
    A response whose payload doesn't have the size or digest it states is an error."""
    warc, rest = _headers(data)
    http, body = _headers(rest[:int(warc["content-length"])])
    kind, size = warc["warc-type"], int(http.get("content-length", len(body)))
    method, _, stated = warc.get("warc-payload-digest", "").partition(":")
    digest = stated if kind == "revisit" else base64.b32encode(hashlib.sha1(body).digest()).decode()
    if kind == "response" and (len(body) != size or method == "sha1" and stated != digest):
        raise ValueError(f"record {warc['warc-record-id']} is damaged")
    refers_to = warc.get("warc-refers-to")
    return {"record_id": warc["warc-record-id"].strip("<>"), "record_type": kind, "payload_digest": digest,
            "payload_bytes": size, "refers_to": refers_to and refers_to.strip("<>"),
            "target_uri": warc.get("warc-target-uri"), "payload": body if kind == "response" else None}


# ---------------------------------------------------------------- packages

def build_package(records: list[tuple[int, bytes]]) -> bytes:
    """A ZIP package of (page id, record) pairs and their index."""
    archive, index = bytearray(), []
    for page_id, record in records:
        packer = zlib.compressobj(3, zlib.DEFLATED, 31)
        member = packer.compress(record) + packer.flush()
        index.append(f"urn:page:{page_id} {json.dumps({'filename': ARCHIVE, 'offset': len(archive), 'length': len(member)})}\n")
        archive += member
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        package.writestr(ARCHIVES + ARCHIVE, bytes(archive))
        package.writestr(INDEX, "".join(index))
    return out.getvalue()


def indexed_records(read_at: Callable[[int, int], bytes], size: int) -> list[tuple[int, int]]:
    """Offset and length in a package of each record that an index lists, in order. Index
    lines end in a JSON object with the archive's name and the record's place in it."""
    members, found = package_members(read_at, size), set()
    for name, (at, length) in members.items():
        if name.startswith("indexes/") and name.endswith((".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")):
            lines = read_at(at, length)
            for line in (gzip.decompress(lines) if name.endswith(".gz") else lines).decode().splitlines():
                if "{" in line and not line.startswith("!"):
                    place = json.loads(line[line.index("{"):])
                    archive = members[ARCHIVES + place["filename"].removeprefix(ARCHIVES)]
                    found.add((archive[0] + int(place["offset"]), int(place["length"])))
    return sorted(found)


def package_members(read_at: Callable[[int, int], bytes], size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of each stored member of a ZIP file, from its central
    directory. ``read_at(offset, length)`` reads a byte range."""
    tail_at = max(0, size - 65_557)  # the end record and its longest comment
    tail = read_at(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: no end record")
    entries, length, offset = struct.unpack_from("<HII", tail, end + 10)
    if entries == 0xFFFF or 0xFFFFFFFF in (length, offset):
        locator = read_at(tail_at + end - 20, 20)
        if locator[:4] == b"PK\6\7":
            record = read_at(struct.unpack_from("<Q", locator, 8)[0], 56)
            entries, length, offset = struct.unpack_from("<QQQ", record, 32)
    directory, at, members = read_at(offset, length), 0, {}
    for _ in range(entries):
        if directory[at:at + 4] != b"PK\1\2":
            raise ValueError("damaged ZIP directory")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full = struct.unpack_from("<II", directory, at + 20)
        n_name, n_extra, n_comment = struct.unpack_from("<HHH", directory, at + 28)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + n_name].decode("utf-8")
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: 8-byte values, only of the fields that overflow, in this order
                wide = iter(struct.unpack_from(f"<{min(n, 24) // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        if method == 0:
            n_name_here, n_extra_here = struct.unpack("<HH", read_at(header + 26, 4))
            members[name] = (header + 30 + n_name_here + n_extra_here, packed)
        at += 46 + n_name + n_extra + n_comment
    return members


# ---------------------------------------------------------------- jobs

def write_packages(pages: DataFrame, path: str, *, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_revisit_bytes: int = 0, package_bytes: int = 32 << 20) -> DataFrame:
    """Write each row of ``pages`` as a record into packages under ``path`` and
    return the packages' paths.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the largest id holds the payload. A NULL page is an empty payload, a
    NULL or blank address becomes ``urn:page:<id>``. Ids must be distinct whole
    numbers. A retried task writes files of its own; only those of the attempt
    that succeeded are returned.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), payload.alias("html"),
                        F.sha1(payload.cast("binary")).alias("digest"))
    # Staged, so that the join can split a payload that very many pages have.
    latest = staged(rows.where(F.octet_length("html") >= min_revisit_bytes)
                    .groupBy("digest").agg(F.max("page_id").alias("latest")), "payloads")
    rows = rows.join(latest, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("latest") > F.col("page_id"), F.col("latest")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(path)
        store.create_dir(folder, recursive=True)
        records, size = [], 0

        def flush() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.wacz"
            with store.open_output_stream(f"{folder}/{name}") as out:
                out.write(build_package(records))
            return pa.record_batch({"package": [f"{path}/{name}"]})

        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                records.append((page_id, warc_record(page_id, url, html.encode(), refers_to)))
                size += len(records[-1][1])
                if size >= package_bytes:
                    yield flush()
                    records, size = [], 0
        if records:
            yield flush()

    return staged(rows.mapInArrow(write, "package string"), "packages")


def read_packages(packages: DataFrame, *, range_bytes: int = 4 << 20) -> DataFrame:
    """All indexed records of the packages whose paths are in column ``package``:
    the fields of ``RECORD`` and ``payload``. A package may hold several archives and indexes.

    The indexes are read first; then byte ranges of about ``range_bytes`` are dealt to as many tasks
    as their total size asks for. A package that is named twice is read twice; without packages there are no records."""
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("package").to_pylist():
                store, path = open_store(uri)
                with store.open_input_file(path) as file:
                    places = indexed_records(lambda at, n: file.read_at(n, at), file.size())
                rows: list[list[tuple[int, int]]] = []
                for at, n in places:
                    if not rows or at + n - rows[-1][0][0] > range_bytes:
                        rows.append([])
                    rows[-1].append((at, n))
                yield pa.record_batch({"package": pa.array([uri] * len(rows), pa.string()),
                                       "starts": pa.array([[at for at, _ in r] for r in rows], pa.list_(pa.int64())),
                                       "sizes": pa.array([[n for _, n in r] for r in rows], pa.list_(pa.int64()))})

    fields = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("refers_to", pa.string()), ("target_uri", pa.string()),
                        ("payload", pa.binary())])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, starts, sizes in zip(*(batch.column(c).to_pylist() for c in ("package", "starts", "sizes"))):
                store, path = open_store(uri)
                with store.open_input_file(path) as file:
                    data = file.read_at(starts[-1] + sizes[-1] - starts[0], starts[0])
                places = [(at - starts[0], at - starts[0] + n) for at, n in zip(starts, sizes)]
                yield pa.RecordBatch.from_pylist([parse_record(zlib.decompress(data[a:b], 31) if data[a:a + 2] == b"\x1f\x8b" else data[a:b])
                                                  for a, b in places], fields)

    dealt = staged(packages.mapInArrow(ranges, "package string, starts array<long>, sizes array<long>"), "ranges")
    size = dealt.agg(F.sum(F.element_at("starts", -1) + F.element_at("sizes", -1) - F.element_at("starts", 1))).first()[0] or 0
    # The rows are tiny: without a number of tasks they would all be read by one.
    tasks = max(size // TASK_BYTES, min(size // range_bytes, dealt.sparkSession.sparkContext.defaultParallelism), 1)
    return (dealt.repartition(tasks, F.xxhash64("package", F.element_at("starts", 1)))
            .mapInArrow(records, RECORD + ", payload binary"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all web pages into packages, read them back, and list each page's record."""
    packages = write_packages(corpus_table(spark, root, "pages"), scratch_path(spark, "archives"))
    page_id = lambda c: F.substring_index(c, ":", -1).cast("long")
    return read_packages(packages).select(page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                          page_id("refers_to").alias("refers_to"), "target_uri")
