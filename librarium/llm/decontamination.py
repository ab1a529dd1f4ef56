"""Benchmark passages in training text, found through a positional inverted index.

The index is a table of segments. A segment covers some documents whole and
holds, for every term in them, the sorted list of word positions at which it
occurs, as a search engine's segment does: it is built where the documents are
read, without a shuffle, and serves any number of benchmarks. A phrase is looked
up per segment from its rarest term: that term's positions, less its offset in
the phrase, are the possible starts, and each further term's list, again less
its offset, strikes out starts until none are left or all terms agree. Most
phrases end at their first term.

The benchmark is a stored table as well. Each task that searches segments reads
it in blocks of a fixed number of words, so that its size is bound neither by the
driver's memory nor by a task's, and the index is read once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from librarium.llm.workers import releasing
from librarium.session import stage

#: Words after which a segment ends (with its last document whole).
SEGMENT_WORDS = 500_000
#: Segments that a task holds at once while it writes the index or reads it.
SEGMENTS_AT_ONCE = 2
#: Benchmark words that a task holds at once.
BLOCK_WORDS = 2_000_000

_WORD_BYTES = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32
                    for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters a-z (A-Z count as these) and characters beyond ASCII, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def build_index(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The index table, written to the shared folder.

    One row per segment: ``segment``, ``ids`` of its documents, ``starts`` (the
    position of each document's first word, and the end), ``terms`` (joined by
    spaces), and for each term the end of its list in ``positions``. One position stays empty
    between documents, so that no phrase reaches into the next.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def pack(number: int, ids: list, texts: list[np.ndarray], number_of: dict[bytes, int]) -> dict:
        terms, lengths = np.concatenate(texts), np.array([len(t) for t in texts])
        positions = np.arange(len(terms)) + np.repeat(np.arange(len(texts)), lengths)
        return {"segment": f"{TaskContext.get().partitionId()}-{number}", "ids": ids,
                "starts": np.concatenate(([0], np.cumsum(lengths + 1))).astype("<i8").tobytes(),
                "terms": b" ".join(number_of), "ends": np.cumsum(np.bincount(terms)).astype("<i8").tobytes(),
                "positions": positions[np.argsort(terms, kind="stable")].astype("<i4").tobytes()}

    @releasing
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Words are kept as numbers of terms: 4 bytes each, where the words themselves would take over 40.
        number, size, ids, texts, number_of = 0, 0, [], [], defaultdict(count().__next__)
        for batch in batches:
            for key, text in zip(batch["id"].astype(object).where(batch["id"].notna(), None), batch["text"], strict=True):
                own = words_of(text)
                ids.append(key)
                texts.append(np.fromiter(map(number_of.__getitem__, own), np.int32, len(own)))
                size += len(own)
                if size >= SEGMENT_WORDS:
                    yield pd.DataFrame([pack(number, ids, texts, number_of)])
                    number, size, ids, texts, number_of = number + 1, 0, [], [], defaultdict(count().__next__)
        if ids:
            yield pd.DataFrame([pack(number, ids, texts, number_of)])

    kind = rows.schema["id"].dataType.simpleString()
    return stage(rows.mapInPandas(run, f"segment string, ids array<{kind}>, starts binary, terms binary, "
                                       "ends binary, positions binary"), "postings", SEGMENTS_AT_ONCE)


class _Block:
    """Phrases of some benchmark items as numbers of terms, each phrase once."""

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int):
        self.items = [key for key, _ in items]
        phrases: dict[tuple[bytes, ...], set[int]] = defaultdict(set)
        for i, (_, words) in enumerate(items):
            for start in range(max(1, len(words) - window + 1)):
                phrases[tuple(words[start:start + window])].add(i)
        number_of: dict[bytes, int] = defaultdict(count().__next__)
        self.phrases = np.full((len(phrases), window), -1, np.int32)
        for row, phrase in enumerate(phrases):
            self.phrases[row, :len(phrase)] = [number_of[w] for w in phrase]
        self.terms, self.owners = list(number_of), [sorted(p) for p in phrases.values()]


def find_phrase(lists: list[np.ndarray], slop: int, starts: np.ndarray) -> tuple[np.ndarray, int]:
    """Positions of a phrase's rarest term where term i occurs i words from the phrase's start, and that term's offset.

    A term may also stand ``slop`` words from its place, but within the same document; ``starts`` are those of the documents.
    """
    order = sorted(range(len(lists)), key=lambda i: len(lists[i]))
    rarest = order[0]
    at = lists[rarest]
    for i in order[1:]:
        if not len(at):
            break
        first, last = at + (i - rarest - slop), at + (i - rarest + slop)
        if slop:
            after = np.searchsorted(starts, at, "right")
            first, last = np.maximum(first, starts[after - 1]), np.minimum(last, starts[after] - 2)
        low = np.searchsorted(lists[i], first)
        at = at[(low < len(lists[i])) & (lists[i][np.minimum(low, len(lists[i]) - 1)] <= last)]
    return at, rarest


def _search(segment: dict, block: _Block, slop: int) -> Iterator[dict]:
    """The documents of a segment that hold phrases of the block: where, and of which items."""
    numbers = {term: i for i, term in enumerate(segment["terms"].split(b" "))}
    local = np.array([numbers.get(t, -1) for t in block.terms] + [-1])
    ends = np.concatenate((np.frombuffer(segment["ends"], "<i8"), [0]))
    positions, starts = np.frombuffer(segment["positions"], "<i4"), np.frombuffer(segment["starts"], "<i8")
    terms = local[block.phrases]
    found: dict[int, tuple[list, set]] = defaultdict(lambda: ([], set()))
    for row in np.flatnonzero(((terms >= 0) | (block.phrases < 0)).all(axis=1)):
        length = int((block.phrases[row] >= 0).sum())
        lists = [positions[ends[t - 1]:ends[t]] for t in terms[row, :length]]
        found_at, offset = find_phrase(lists, slop, starts)
        for at in found_at.tolist():
            document = int(np.searchsorted(starts, at, "right")) - 1
            first, end = at - offset - int(starts[document]), int(starts[document + 1] - starts[document]) - 1
            spans, items = found[document]
            spans.append({"from": max(first, 0), "to": min(first + length, end)})
            items.update(block.owners[row])
    for document, (spans, items) in found.items():
        yield {"segment": segment["segment"], "document": document, "spans": spans,
               "items": [block.items[i] for i in sorted(items)]}


def _stored_items(files: list[str]) -> Iterator[tuple[object, str | None]]:
    """(item, text) of all rows of Parquet files, a few at a time."""
    for file in files:
        filesystem, path = fs.FileSystem.from_uri(file)
        with filesystem.open_input_file(path) as source:
            for batch in pq.ParquetFile(source).iter_batches(1_000, columns=["item", "text"]):
                yield from zip(batch["item"].to_pylist(), batch["text"].to_pylist(), strict=True)


def _blocks(rows: Iterable[tuple[object, str | None]], window: int) -> Iterator[_Block]:
    items, size = [], 0
    for item, text in rows:
        if words := words_of(text):
            items.append((item, words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield _Block(items, window)
            items, size = [], 0
    if items:
        yield _Block(items, window)


def find_passages(index: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0,
                  item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, spans, items) for every indexed document.

    Phrases are all runs of ``window`` words of a benchmark text, or the whole
    text if it is shorter. ``spans`` are the word ranges of their occurrences
    in the document, ``items`` the benchmark items that they belong to. With
    ``slop`` a phrase also matches where each word stands at most so many words
    from its place. Null texts and texts without words hold no phrase; repeated
    rows on either side count like others, repeated items once.
    """
    queries = benchmark.select(F.col(item_column).alias("item"), F.col(text_column).alias("text"))
    kind = queries.schema["item"].dataType.simpleString()
    schema = f"segment string, document int, spans array<struct<from: long, to: long>>, items array<{kind}>"
    files = stage(queries, "benchmark").inputFiles()

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A batch holds many segments; only the one that is searched is taken out of it.
        for batch in batches:
            for block in _blocks(_stored_items(files), window):
                for i in range(batch.num_rows):
                    rows = list(_search(batch.slice(i, 1).to_pylist()[0], block, slop))
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, found_kind)

    found_kind = to_arrow_schema(StructType.fromDDL(schema))
    matches = index.select("segment", "starts", "terms", "ends", "positions").mapInArrow(run, schema)

    @releasing
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for segment, ids, starts in zip(batch["segment"], batch["ids"], batch["starts"], strict=True):
                lengths = np.diff(np.frombuffer(starts, "<i8")) - 1
                yield pd.DataFrame({"segment": segment, "document": np.arange(len(ids)), "id": list(ids),
                                    "n_words": lengths})

    id_kind = index.schema["ids"].dataType.elementType.simpleString()
    documents = index.select("segment", "ids", "starts").mapInPandas(
        listed, f"segment string, document int, id {id_kind}, n_words long")
    merged = matches.groupBy("segment", "document").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    empty = [F.coalesce(c, F.array().cast(merged.schema[c].dataType)).alias(c) for c in ("spans", "items")]
    return documents.join(merged, ["segment", "document"], "left").select("id", "n_words", *empty)


def covered_words(spans: str = "spans") -> F.Column:
    """Number of words in at least one of the sorted ``spans``."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0).cast("long"), s["to"] - F.greatest(a["end"], s["from"]))).alias("n"),
        F.greatest(a["end"], s["to"]).alias("end")), lambda a: a["n"])
