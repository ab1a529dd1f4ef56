"""Web archives (WARC): written with revisit records for repeated payloads, and read in parallel.

A WARC file can only be read safely from its start: each record states its
length, and the text that begins a record may also stand inside a payload, for
example in an archived page about archives. To read parts of a file at once
nevertheless, each part is searched for anything that looks like a record. Such
a candidate leads to the place after its stated end, and so on, until the chain
leaves the part. Which candidates are records follows from the start of the
file: those that are reached from there. Chains over parts are followed by
pointer jumping, which doubles its reach in each round, so a file of n parts
takes log2(n) rounds.
"""

from __future__ import annotations

import base64
import re
import uuid
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from librarium.session import new_shared_dir, stage

MAGIC = b"WARC/1.0\r\n"
#: Bytes after which a file ends (with its last record whole).
FILE_BYTES = 256 << 20
#: Bytes of a file that one task searches or reads.
PART_BYTES = 8 << 20

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_LENGTH = re.compile(rb"\r\nContent-Length: (\d+)(?=\r\n|$)")
_RECORD = "<urn:page:{}>"


# ---------------------------------------------------------------- writing

def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives label payloads."""
    return base64.b32encode(sha1(payload).digest()).decode()


def record(page: str, url: str | None, payload: bytes, date: str, first: str | None) -> bytes:
    """One record: a response, or a revisit of page ``first`` that leaves out the payload."""
    block = HTTP + (payload if first is None else b"")
    head = {"WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": _RECORD.format(page),
            "WARC-Date": date, "WARC-Target-URI": quote(url, "!#$%&'()*+,/:;=?@[]~") if url else "about:blank",
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "X-Payload-Length": len(payload)}
    if first is not None:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest",
                 "WARC-Refers-To": _RECORD.format(first)}
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    return MAGIC + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, date: str, least_bytes: int = 0, id_column: str = "page_id",
                   url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Write a record per page, where the pages are; returns the committed list of files (``file``, ``bytes``).

    Of pages whose payloads are equal and have ``least_bytes`` or more, that
    with the smallest id holds the payload and the others refer to it. A null
    page has an empty payload. Pages without an id are never referred to.
    Other columns are ignored. A task that runs twice leaves files that the
    list does not name.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                        F.coalesce(F.col(html_column), F.lit("")).alias("html"))
    digest = F.sha1(F.col("html").cast("binary"))
    repeated = (rows.where(F.octet_length("html") >= least_bytes).select("id", digest.alias("digest"))
                    .groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1 and first is not null").select("digest", "first"))
    # Written first, so that its true size decides whether it is sent to the pages or both are shuffled.
    repeated = stage(repeated, "repeated-payloads")
    marked = (rows.withColumn("digest", digest).join(repeated, "digest", "left")
                  .select(F.col("id").cast("string").alias("id"), "url", "html",
                          F.when(F.col("id").isNull() | (F.col("id") != F.col("first")), F.col("first")).cast("string")
                           .alias("first")))
    folder = new_shared_dir(pages.sparkSession, "archives")
    filesystem, path = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(path, recursive=True)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, path = fs.FileSystem.from_uri(folder)
        out = name = None
        for batch in batches:
            for page, url, html, first in batch.itertuples(index=False):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc"
                    out = filesystem.open_output_stream(f"{path}/{name}")
                out.write(record(page or "", url, html.encode("utf-8", "surrogatepass"), date, first))
                if out.tell() >= FILE_BYTES:
                    yield pd.DataFrame({"file": [f"{folder}/{name}"], "bytes": [out.tell()]})
                    out.close()
                    out = None
        if out is not None:
            yield pd.DataFrame({"file": [f"{folder}/{name}"], "bytes": [out.tell()]})
            out.close()

    return stage(marked.mapInPandas(run, "file string, bytes long"), "archive-list")


# ---------------------------------------------------------------- reading

class _Reader:
    """Bytes of a file from any place, with a part of it kept."""

    def __init__(self, uri: str, start: int = 0, end: int = 0):
        filesystem, path = fs.FileSystem.from_uri(uri)
        self.source = filesystem.open_input_file(path)
        self.size, self.start = self.source.size(), start
        self.part = self.source.read_at(max(0, min(end, self.size) - start), start)

    def read(self, at: int, n: int) -> bytes:
        if self.start <= at and at + n <= self.start + len(self.part):
            return self.part[at - self.start:at - self.start + n]
        return self.source.read_at(max(0, min(n, self.size - at)), at)

    def header(self, at: int) -> tuple[bytes, int, int] | None:
        """Header of the record at a place, where its block starts, and the block's length; None if there is none."""
        n = 1024
        while (end := (head := self.read(at, min(n, self.size - at))).find(b"\r\n\r\n")) < 0:
            if not head.startswith(MAGIC) or at + n >= self.size:
                return None
            n *= 8
        length = _LENGTH.search(head, 0, end)
        if not head.startswith(MAGIC) or not length or len(length[1]) > 18:
            return None
        return head[:end], at + end + 4, int(length[1])


def _candidates(reader: _Reader, start: int, end: int) -> list[tuple[int, int]]:
    """(place, exit) of all that looks like a record in a part; ``exit`` is where its chain leaves the part."""
    ahead = reader.read(start, min(end + len(MAGIC) - 1, reader.size) - start)
    follows: dict[int, int] = {}
    at = ahead.find(MAGIC)
    while at >= 0:
        if found := reader.header(start + at):
            follows[start + at] = found[1] + found[2] + 4
        at = ahead.find(MAGIC, at + 1)
    # From the last to the first, so that each exit is known when a chain arrives at it.
    exits: dict[int, int] = {}
    for place in sorted(follows, reverse=True):
        after = follows[place]
        if after >= end or after in exits:
            exits[place] = exits.get(after, after)
    return list(exits.items())


def record_starts(files: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """(file, start, end, first) for each part of each file in which a record starts, the first of them at ``first``.

    A false candidate is never returned, whatever payloads hold, since only
    places that the file's first record leads to are.
    """
    parts = files.select("file", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)),
                                                               F.lit(part_bytes).cast("long"))).alias("start"))
    parts = parts.select("file", "start", F.least(F.col("start") + part_bytes, "bytes").alias("end"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, start, end in batch.itertuples(index=False):
                found = _candidates(_Reader(file, start, end + len(MAGIC)), start, end)
                yield pd.DataFrame({"file": file, "place": [f[0] for f in found], "exit": [f[1] for f in found]}
                                   ).astype({"place": "int64", "exit": "int64"})

    jumps = stage(parts.repartition("file", "start").mapInPandas(run, "file string, place long, exit long"), "record-chains")
    reached = files.where("bytes > 0").select("file", F.lit(0).cast("long").alias("place"))
    most = files.agg(F.max("bytes")).first()[0] or 0
    for _ in range((-(-most // part_bytes)).bit_length()):
        further = reached.join(jumps, ["file", "place"]).select("file", F.col("exit").alias("place"))
        reached = stage(reached.unionByName(further).distinct(), "record-starts")
        next_ = jumps.select("file", F.col("place").alias("exit"), F.col("exit").alias("later"))
        jumps = stage(jumps.join(next_, ["file", "exit"], "left")
                           .select("file", "place", F.coalesce("later", "exit").alias("exit")), "record-chains")
    first = reached.withColumn("start", F.col("place") - F.col("place") % part_bytes)
    return parts.join(first.groupBy("file", "start").agg(F.min("place").alias("first")), ["file", "start"])


def read_archives(files: DataFrame, part_bytes: int = PART_BYTES, payloads: bool = True) -> DataFrame:
    """The records of listed files.

    Columns: ``page`` (id as text, null without one), ``url``, ``record_type``,
    ``refers_to``, ``payload_bytes`` and ``payload_digest`` of the full payload,
    and, if asked for, ``payload``, which is null for revisits. Bytes that do
    not follow from a file's first record raise an error.
    """
    columns = ("page string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string"
               + ", payload binary" * payloads)

    def page_of(value: str | None) -> str | None:
        return value[len("<urn:page:"):-1] or None if value else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, start, end, at in batch[["file", "start", "end", "first"]].itertuples(index=False):
                reader, rows = _Reader(file, start, end), []
                while at < end:
                    if (found := reader.header(at)) is None:
                        raise ValueError(f"{file} holds no record at {at}")
                    head, block, length = found
                    at = block + length + 4
                    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                    kind, payload = fields["WARC-Type"], None
                    size, digest = int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if kind == "response":
                        payload = reader.read(block, length).split(b"\r\n\r\n", 1)[1]
                        if (size, digest) != (len(payload), payload_digest(payload)):
                            raise ValueError(f"{file} holds a damaged payload at {block}")
                    rows.append((page_of(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], kind,
                                 page_of(fields.get("WARC-Refers-To")), size, digest, *[payload] * payloads))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in columns.split(", ")])

    return record_starts(files, part_bytes).repartition("file", "start").mapInPandas(run, columns)
