"""Writing pages to WARC archives and reading archives in splits.

Each record is a gzip member of its own. A payload seen before is stored
once: the record with the smallest page_id is the response, later ones are
revisits that name it and keep its HTTP header, whose Content-Length is the
full payload's.

The reader shares a file among tasks by byte ranges. A task looks for the
first gzip magic in its range, accepts a candidate only if it inflates to a
WARC header, and then goes from member to member. It owns the records that
start inside its range and reads past the end to finish the last one. A
payload that is itself a gzipped WARC must be stored compressed, as this
writer does, or its records could be taken for the archive's own.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.stores import create, locate

GZIP_MAGIC = b"\x1f\x8b\x08"
END = b"\r\n"
SPLIT_BYTES = 32 << 20
BLOCK, STEP, BATCH_BYTES = 1 << 20, 1 << 14, 16 << 20
# Shorter payloads are stored again each time.
LEAST_SHARED_BYTES = 100
RECORDS = "page_id long, record_type string, target_uri string, payload_digest string, payload_bytes long, refers_to long, payload binary"


def _record(page_id: str | None, url: str | None, payload: bytes, digest: str, original: str | None, date: str) -> bytes:
    revisit = original is not None and original != page_id
    http = END.join([b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=utf-8", b"Content-Length: %d" % len(payload), END])
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{page_id or ''}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=URI_CHARACTERS)}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [
            f"WARC-Refers-To: <urn:page:{original}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
    return gzip.compress("\r\n".join(head).encode() + 2 * END + block + 2 * END) + gzip.flush()


# Reserved characters and the per cent sign stay, so that an encoded URL is not encoded twice.
URI_CHARACTERS = "%:/?#[]@!$&'()*+,;=~"


def _write(folder: str, date: str) -> Callable:
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store = path = out = None
        size = 0
        for pages in batches:
            if out is None:
                store, inside, path = create(folder, "pages", ".warc.gz")
                out = store.open_output_stream(inside, compression=None)
            for page_id, url, payload, digest, original in zip(
                *(pages[c].astype(object).where(pages[c].notna(), None) for c in pages.columns), strict=True
            ):
                size += out.write(_record(page_id, url, payload, digest, original, date))
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "length": [size]})

    return write


def write_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html); returns path and length of every archive.

    The result is lazy: store it before use, since running it again writes new
    archives. A null html is an empty payload, a null url is about:blank.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    rows = pages.select("page_id", "url", payload).withColumn("digest", F.sha2("payload", 256))
    repeated = (
        rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
    )
    # As text, since numbers beside nulls would reach the writer as floats.
    page, original = (F.col(c).cast("string").alias(c) for c in ("page_id", "original"))
    records = rows.join(repeated, "digest", "left").select(page, "url", "payload", "digest", original)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return records.mapInPandas(_write(folder, date), "path string, length long")


class _Source:
    """Random reads of a file through one block of it."""

    def __init__(self, path: str):
        store, inside = locate(path)
        self.file, self.begin, self.block = store.open_input_file(inside), 0, b""

    def load(self, at: int, need: int) -> int:
        """Have ``need`` bytes from ``at`` in the block, if the file has them; returns their place there."""
        if at < self.begin or at + need > self.begin + len(self.block):
            self.begin, self.block = at, self.file.read_at(max(need, BLOCK), at)
        return at - self.begin

    def find_magic(self, at: int, end: int) -> int | None:
        """Where the first gzip magic at or after ``at`` begins, if before ``end``."""
        while at < end:
            place = self.load(at, len(GZIP_MAGIC))
            hit = self.block.find(GZIP_MAGIC, place)
            if hit >= 0:
                return self.begin + hit if self.begin + hit < end else None
            at = max(at + 1, self.begin + len(self.block) - len(GZIP_MAGIC) + 1)
        return None

    def inflate(self, at: int) -> tuple[bytes, int] | None:
        """The WARC record in the member at ``at`` and where the member ends; None if there is none."""
        gzip, parts, checked = zlib.decompressobj(31), [], False
        try:
            while not gzip.eof:
                place = self.load(at, STEP)
                piece = self.block[place : place + STEP]
                if not piece:
                    return None
                parts.append(gzip.decompress(piece))
                at += len(piece)
                if not checked and sum(map(len, parts)) >= 5:
                    if not b"".join(parts).startswith(b"WARC/"):
                        return None
                    checked = True
        except zlib.error:
            return None
        return (b"".join(parts), at - len(gzip.unused_data)) if checked else None


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (x.decode("utf-8", "replace").partition(":") for x in lines.split(END)[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page_number(uri: str | None) -> int | None:
    digits = (uri or "").strip("<>").removeprefix("urn:page:")
    return int(digits) if digits.lstrip("-").isdigit() else None


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(2 * END)
    fields = _fields(head)
    block = rest[: int(fields.get("content-length", 0))]
    payload, length = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(2 * END)
        length = int(_fields(http).get("content-length", len(payload)))
    kind = fields.get("warc-type")
    return (
        _page_number(fields.get("warc-record-id")), kind, fields.get("warc-target-uri"),
        fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
        length, _page_number(fields.get("warc-refers-to")), None if kind == "revisit" else payload,
    )


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in RECORDS.split(", ")]
    for ranges in batches:
        for path, begin, end in ranges[["path", "begin", "end"]].itertuples(index=False):
            source, rows, held, at = _Source(path), [], 0, begin
            while (start := source.find_magic(at, end)) is not None:
                member = source.inflate(start)
                if member is None:
                    at = start + 1
                    continue
                record, at = member
                rows.append(_parse(record))
                held += len(record)
                if held > BATCH_BYTES:
                    yield _frame(rows, names)
                    rows, held = [], 0
            yield _frame(rows, names)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "payload_bytes": "Int64", "refers_to": "Int64"})


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Every record of the gzipped WARC files in ``files`` (path, length); no row for an empty file.

    page_id and refers_to are null for records that `write_pages` did not write,
    and a revisit has no payload. For archives from elsewhere, Spark's
    binaryFile source lists path and length without reading contents.
    """
    begins = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long"))
    ranges = files.where("length > 0").select("path", "length", F.explode(begins).alias("begin"))
    ranges = ranges.select("path", "begin", F.least("length", F.col("begin") + split_bytes).alias("end"))
    return ranges.repartition(max(1, ranges.count())).mapInPandas(_read, RECORDS)


def verified_digest(digest: Column, payload: Column) -> Column:
    """The payload's own digest where there is a payload, else the digest that the header states."""
    return F.coalesce(F.sha2(payload, 256), digest)
