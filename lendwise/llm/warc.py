"""Web archives written and read by Spark, and the ordered index of their captures.

Archives hold one WARC record per page.  A page whose payload equals that of a
page with a smaller id becomes a revisit record that refers to it.  Every record
is a gzip member of its own, so that it can be read without those before it.

Reading an archive gives one run of captures, sorted by URL key and time.  The
index is made by external merging: key ranges are dealt to tasks, and each
task merges the parts of all runs that fall into its range with a loser tree.
The index names each record's archive and its place there.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lendwise.llm.staging import new_folder, staged
from lendwise.sources.tables import read_table

#: Compressed bytes of an archive, which one task reads; only a record that is larger by itself makes a larger one.
ARCHIVE_BYTES = 16_000_000

#: Captures that one task merges, about.
RANGE_CAPTURES = 50_000

#: Bytes that are decompressed at a time.
_BLOCK = 16_384

#: Ends each file that Spark's text writer makes: a gzip member without content, one character for each byte.
_CLOSING = gzip.compress(b"", mtime=0).decode("latin-1")

_HEX32, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_LINE = "\r\n"
_ID = "urn:page:"

_FIELDS = {
    "url_key": "string",
    "captured_at": "string",
    "page_id": "long",
    "record_type": "string",
    "refers_to": "long",
    "payload_bytes": "long",
    "payload_digest": "string",
    "url": "string",
    "archive": "string",
    "offset": "long",
    "length": "long",
    "position": "long",
}
_CAPTURES = ", ".join(f"{name} {kind}" for name, kind in _FIELDS.items())
_CAPTURE_BATCH = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in _FIELDS.items()])


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in base32, without its name."""
    digest = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), _HEX32, _BASE32)


def _revisits(pages: DataFrame) -> DataFrame:
    """Pages whose payload a page with a smaller id has, and that page."""
    ids = staged(pages.select("page_id", F.unhex(F.sha1("payload")).alias("digest")), "digests")
    first = ids.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    later = ids.join(first.drop("n"), "digest").where("page_id > refers_to")
    return staged(later.select(F.col("page_id").alias("later"), "refers_to").distinct(), "revisits")


def _archives(archive_bytes: int):
    """Compress each record by itself and put the results together to whole archives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for record in batch.column("record"):
                member = gzip.compress(record.as_buffer(), 6, mtime=0)
                if held and size + len(member) > archive_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)])], ["archive"])
                    held, size = [], 0
                held.append(member)
                size += len(member)
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)])], ["archive"])

    return run


def write_archives(pages: DataFrame, folder: str, captured_at: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files below ``folder``, one record for each page.

    ``captured_at`` is the capture time, as 2026-01-31T00:00:00Z.  A null html
    is an empty payload.  An archive takes up to ``archive_bytes`` when
    compressed; a larger record gets one for itself.  Rows that repeat a
    page_id are records of their own.
    """
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("payload"))
    rows = pages.join(_revisits(pages), F.col("page_id") == F.col("later"), "left")
    size = F.octet_length("payload").cast("string")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "), size, F.lit(2 * _LINE))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    refers = F.concat(
        F.lit(f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{_LINE}WARC-Refers-To: <{_ID}"),
        F.col("refers_to").cast("string"),
        F.lit(f">{_LINE}"),
    )
    record = F.concat(
        F.lit(f"WARC/1.1{_LINE}WARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{_LINE}WARC-Record-ID: <{_ID}"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">{_LINE}WARC-Date: {captured_at}{_LINE}WARC-Target-URI: "),
        F.regexp_replace("url", r"[\r\n]", " "),
        F.lit(f"{_LINE}WARC-Payload-Digest: sha1:"),
        payload_digest(F.col("payload")),
        F.lit(_LINE),
        F.coalesce(refers, F.lit("")),
        F.lit(f"Content-Type: application/http;msgtype=response{_LINE}Content-Length: "),
        F.octet_length(block).cast("string"),
        F.lit(2 * _LINE),
        block,
        F.lit(2 * _LINE),
    )
    archives = rows.select(record.cast("binary").alias("record")).mapInArrow(_archives(archive_bytes), "archive binary")
    writer = archives.select(F.col("archive").cast("string")).write.option("maxRecordsPerFile", 1)
    writer.option("encoding", "ISO-8859-1").option("lineSep", _CLOSING).text(folder)


def url_key(url: str) -> str:
    """A URL with its host's parts in reverse order, so that hosts of one domain sort together.

    A port stays unless it is the usual one of http or https.
    """
    try:
        parts = urlsplit(url.strip().lower())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url.strip().lower()
    host = ",".join(reversed(host.removeprefix("www.").split(".")))
    if port is not None and (parts.scheme, port) not in (("http", 80), ("https", 443)):
        host += f":{port}"
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _headers(file) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name."""
    found = {}
    while (line := file.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def _page(urn: str) -> int | None:
    number = urn.strip("<>").removeprefix(_ID)
    return int(number) if number else None


def _members(content: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Place, compressed length and content of each gzip member that has content."""
    at = 0
    while at < len(content):
        start, parts, member = at, [], zlib.decompressobj(31)
        while not member.eof:
            if at == len(content):
                raise ValueError("the archive ends within a record")
            block = content[at : at + _BLOCK]
            parts.append(member.decompress(block))
            at += len(block)
        at -= len(member.unused_data)
        if record := b"".join(parts):
            yield start, at - start, record


def parsed(record: bytes) -> tuple[dict[str, str], int, bytes | None]:
    """Headers, payload size and checked payload of a record; a revisit has no payload of its own."""
    file = io.BytesIO(record)
    file.readline()
    head = _headers(file)
    block = io.BytesIO(file.read(int(head["content-length"])))
    block.readline()
    size = int(_headers(block)["content-length"])
    if head["warc-type"] == "revisit":
        return head, size, None
    payload = block.read()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if len(payload) != size or f"sha1:{digest}" != head["warc-payload-digest"]:
        raise ValueError(f"damaged payload in record {head['warc-record-id']}")
    return head, size, payload


def read_captures(content: memoryview, archive: str) -> list[dict]:
    """Captures of one archive in the order of the index; the payloads of responses are hashed again."""
    found = []
    for offset, length, record in _members(content):
        head, size, _ = parsed(record)
        url = head["warc-target-uri"]
        found.append(
            {
                "url_key": url_key(url),
                "captured_at": head["warc-date"],
                "page_id": _page(head["warc-record-id"]),
                "record_type": head["warc-type"],
                "refers_to": _page(head.get("warc-refers-to", "")),
                "payload_bytes": size,
                "payload_digest": head["warc-payload-digest"].removeprefix("sha1:"),
                "url": url,
                "archive": archive,
                "offset": offset,
                "length": length,
            }
        )
    found.sort(key=lambda c: _order(*(c[name] for name in _ORDER)))
    return [capture | {"position": position} for position, capture in enumerate(found)]


#: Columns that order the index; the last two tell apart records that are equal otherwise.
_ORDER = ("url_key", "captured_at", "page_id", "archive", "offset")


def _order(key: str, captured_at: str, page_id: int | None, archive: str, offset: int) -> tuple:
    """What captures are compared by; those without a page id come first."""
    return key, captured_at, page_id is not None, page_id or 0, archive, offset


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sorted run of captures for each archive."""
    for batch in batches:
        for archive, content in zip(batch.column("archive").to_pylist(), batch.column("content")):
            yield pa.RecordBatch.from_pylist(read_captures(memoryview(content.as_buffer()), archive), _CAPTURE_BATCH)


def merged(runs: list[list], key) -> Iterator:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its match, the winner moves up.

    Taking the least item then costs one match per level.
    """
    k = len(runs)
    if not k:
        return
    sources = [iter(run) for run in runs]
    end = (1,)

    def head(run: int) -> tuple:
        item = next(sources[run], None)
        return end + (run,) if item is None else (0, key(item), run, item)

    losers = [None] * k
    for run in range(k):
        winner, node = head(run), (run + k) // 2
        while node and losers[node] is not None:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        losers[node] = winner
    while losers[0][0] == 0:
        _, _, run, item = losers[0]
        yield item
        winner, node = head(run), (run + k) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        losers[0] = winner


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the parts of all runs that fall into this task's key range."""
    if not (held := [batch for batch in batches if batch.num_rows]):
        return
    # A shuffle may hand over the blocks of a run in another order.
    captures = pa.Table.from_batches(held).sort_by([("archive", "ascending"), ("position", "ascending")]).combine_chunks()
    archives = captures.column("archive").dictionary_encode().combine_chunks().indices.to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(archives)) + 1).tolist(), len(captures)]
    keys = [_order(*key) for key in zip(*(captures.column(name).to_pylist() for name in _ORDER))]
    order = list(merged([range(a, b) for a, b in zip(cuts, cuts[1:])], keys.__getitem__))
    for at in range(0, len(order), 10_000):
        yield from captures.take(pa.array(order[at : at + 10_000])).combine_chunks().to_batches()


def _archive_files(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("archive"), "content")


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """Captures of all archives below ``folder`` in the order of URL key, time and page.

    The result's partitions follow each other in that order.  Their number
    grows with the captures, and captures of one URL may fill several.  A
    record takes ``length`` bytes from ``offset`` on in the file ``archive``.
    """
    runs = staged(_archive_files(spark, folder).mapInArrow(_runs, _CAPTURES), "runs")
    ranges = runs.count() // RANGE_CAPTURES + 1
    return runs.repartitionByRange(ranges, *_ORDER).mapInArrow(_merge_range, _CAPTURES).drop("position")


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, places in zip(batch.column("content"), batch.column("places").to_pylist()):
            view = memoryview(content.as_buffer())
            for place in places:
                record = gzip.decompress(view[place["offset"] : place["offset"] + place["length"]])
                found = {"page_id": place["page_id"], "payload": parsed(record)[2]}
                yield pa.RecordBatch.from_pylist([found], pa.schema([("page_id", pa.int64()), ("payload", pa.binary())]))


def payloads(spark: SparkSession, folder: str, captures: DataFrame) -> DataFrame:
    """``page_id`` and ``payload`` of some rows of the index of ``folder``, each read from its place in its archive.

    A revisit's payload is null; it lies with the page that ``refers_to`` names.
    """
    wanted = captures.groupBy("archive").agg(F.collect_list(F.struct("page_id", "offset", "length")).alias("places"))
    return _archive_files(spark, folder).join(wanted, "archive").mapInArrow(_fetch, "page_id long, payload binary")


def archived_pages(spark: SparkSession, folder: str, captured_at: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Archive all pages, read the archives back, and list every page's record from the merged index."""
    archives = new_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archives, captured_at)
    return capture_index(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key")
