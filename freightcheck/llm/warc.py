"""Web archives: WARC files with one record per page, and reads of selected records.

Writing gives an index first: file, offset, length, URL and digest of every
record. Reading takes the index rows of the wanted records, sorts them by
place, joins neighbouring byte ranges into one read, and parses the records.
Each record is a gzip member of its own, as usual for WARC files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightcheck.llm.storage import new_folder, open_files, stored

#: Bytes of a file before the next one is begun; gap that is read along, and longest read, when ranges are joined.
FILE_BYTES = 256 << 20
GAP = 64 << 10
READ_BYTES = 16 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"
INDEX = "page_id long, url string, digest string, record_type string, file string, offset long, length long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None) -> bytes:
    """A response record, or a revisit record if ``original`` is the page with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if original is None else http
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": DATE,
        # A line end in a URL would end the field.
        "WARC-Target-URI": "".join((url or "").splitlines()),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original is not None:
        fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<urn:page:{original}>"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("utf-8", "replace") + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, _fields(http), payload


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])


def write_archive(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write a record for every row of ``pages`` and return the index of the records.

    Reads ``page_id``, ``url`` and ``html``; null html is an empty payload. Of
    the pages with equal payloads of at least ``least_bytes`` bytes, that with
    the largest ``page_id`` is the response and the others are revisits of it.
    Rows that repeat its id are responses too, and so are all rows if none has
    an id. An empty table gives an empty index. A file left by a lost task is
    not in the index.
    """
    folder = new_folder(pages.sparkSession, "archive")
    rows = pages.select(F.col("page_id").cast("long"), "url",
                        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    originals = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("sha1")
                 .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
                 .select(F.col("sha1").alias("same"), "original"))
    marked = rows.join(originals, F.col("sha1") == F.col("same"), "left").select(
        # As texts, since pandas would turn numbers beside nulls into floating-point ones.
        F.col("page_id").cast("string").alias("page_id"), "url", "payload",
        F.expr("string(if(page_id <=> original, null, original))").alias("original"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = open_files(folder)
        files.create_dir(path, recursive=True)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                index = []
                for page_id, url, payload, original in zip(*(batch[c].astype(object).where(batch[c].notna(), None)
                                                             for c in batch.columns)):
                    if out is None or at >= FILE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = files.open_output_stream(f"{path}/{name}", compression=None)
                    page_id, original = (None if x is None else int(x) for x in (page_id, original))
                    digest = payload_digest(payload)
                    member = gzip.compress(record(page_id, url, payload, digest, original), 6, mtime=0)
                    out.write(member)
                    index.append((page_id, url, digest, "response" if original is None else "revisit",
                                  f"{folder}/{name}", at, len(member)))
                    at += len(member)
                yield pd.DataFrame(index, columns=[x.split()[0] for x in INDEX.split(", ")])
        finally:
            if out is not None:
                out.close()

    return stored(marked.mapInPandas(run, INDEX), "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records of ``index``, all or some of its rows.

    Returns ``page_id, url, record_type, refers_to, payload_digest,
    payload_bytes, payload``, all from the archive files. The payload of a
    revisit is null; its size and digest are those of the page it refers to.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, rows in batch.groupby("file"):
                files, path = open_files(name)
                with files.open_input_file(path) as source:
                    for first, size, own in ranges(list(zip(rows["offset"], rows["length"]))):
                        data = source.read_at(size, first)
                        yield _parsed([gzip.decompress(data[a - first:a - first + n]) for a, n in own])

    # Index rows are small but stand for large reads, so their number doesn't tell how many tasks are needed.
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // READ_BYTES + 1
    dealt = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset")
    return dealt.sortWithinPartitions("file", "offset").mapInPandas(
        run, "page_id long, url string, record_type string, refers_to long, payload_digest string, "
             "payload_bytes long, payload binary")


def ranges(places: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Join sorted byte ranges with small gaps: offset and size of each read, and the ranges in it."""
    own: list[tuple[int, int]] = []
    for offset, length in places:
        if own and (offset - sum(own[-1]) > GAP or offset + length - own[0][0] > READ_BYTES):
            yield own[0][0], sum(own[-1]) - own[0][0], own
            own = []
        own.append((offset, length))
    if own:
        yield own[0][0], sum(own[-1]) - own[0][0], own


def _parsed(records: list[bytes]) -> pd.DataFrame:
    rows = []
    for fields, http, payload in map(parse, records):
        page, original = (fields.get(k, "").removeprefix("<urn:page:").removesuffix(">")
                          for k in ("WARC-Record-ID", "WARC-Refers-To"))
        response = fields["WARC-Type"] == "response"
        rows.append((int(page) if page else None, fields["WARC-Target-URI"], fields["WARC-Type"],
                     int(original) if original else None, fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                     len(payload) if response else int(http["Content-Length"]), payload if response else None))
    found = pd.DataFrame(rows, columns=["page_id", "url", "record_type", "refers_to", "payload_digest",
                                        "payload_bytes", "payload"])
    return found.astype({"page_id": "Int64", "refers_to": "Int64"})
