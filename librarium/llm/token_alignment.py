"""Links between the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text's bytes into tokens. Tokens whose bytes overlap are
linked, and where tokens of both end at the same byte, the text is cut into
groups, which translate a sequence of one vocabulary into the other.

All documents of a batch are merged in lockstep. One vector holds a place in
the tokens of A and in those of B for every document; a long document has
several, a fixed number of tokens apart. Each step links the two tokens at
every place, cuts where both end, and moves past the token that ends first, so
the number of steps does not grow with the batch. Places that are done leave
the vector.

How often two ids are linked in the whole corpus is counted in two levels: a
chunk of documents lists each pair once, with the places of its links in that
list, so only pairs are shuffled, never links.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from librarium.llm.token_files import TextEncoder
from librarium.session import stage

#: Tokens of A between two places of a long document.
STRIDE = 128
#: Characters after which a chunk of documents ends (with its last document whole).
CHUNK_CHARS = 2_000_000


class ByteTokens(TextEncoder):
    """Ids of a byte-level BPE tokenizer; special tokens inside a text are plain text."""

    def __init__(self, path: str):
        super().__init__(path, "<u4")
        self.tokenizer.encode_special_tokens, self.special = True, []


class PieceTokens:
    """Ids of a SentencePiece tokenizer, for texts that start with a blank.

    No piece of such a tokenizer goes on after a word's end, and a line break
    is a byte of its own. So a text's ids are those of its words in turn, which
    are remembered.
    """

    MEMO_SIZE = 400_000
    _WORD = re.compile(r"\n| +[^ \n]*|[^ \n]+")

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("\n" in p or re.search("[^▁]▁", p) for p in pieces):
            raise ValueError(f"pieces of {path} span words")
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(pieces)]
        self.lengths = np.array([len(b) for b in self.bytes])
        self.line_break = self.model.piece_to_id("<0x0A>")
        self._forget()

    def _forget(self) -> None:
        self.memo = {"\n": np.array([self.line_break], "<u4").tobytes()}

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words, or ``b"?"`` where they do not give the word's bytes back."""
        text = "\n" + "\n".join(words)
        ids = np.array(self.model.encode(text, num_threads=1), "<u4")
        breaks = np.flatnonzero(ids == self.line_break)
        packed, cuts = ids.tobytes(), (breaks * 4).tolist()
        self.memo.update({word: packed[start + 4:end] for word, start, end in
                          zip(words, cuts, [*cuts[1:], len(packed)], strict=True)})
        bytes_of = lambda part: b"".join(map(self.bytes.__getitem__, np.frombuffer(part, "<u4").tolist()))
        if bytes_of(packed[4:]) != text.encode():
            self.memo.update({word: b"?" for word in words if bytes_of(self.memo[word]) != word.encode()})

    def encode(self, text: str) -> bytes | None:
        """The ids of a whole text, packed; None if they do not give the text's bytes back."""
        words = self._WORD.findall(text)
        if len(self.memo) > self.MEMO_SIZE:
            self._forget()
        ids = list(map(self.memo.get, words))
        if None in ids:
            self._learn(list(dict.fromkeys(w for w, known in zip(words, ids, strict=True) if known is None)))
            ids = list(map(self.memo.__getitem__, words))
        return None if b"?" in ids else b"".join(ids)


def merge(a_ends: np.ndarray, b_ends: np.ndarray, a_firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of all documents of a batch in order, and which of them end a group.

    ``a_ends`` and ``b_ends`` are the bytes at which tokens end, over all
    documents in a row, and ``a_firsts`` each document's first token of A.
    Returns the linked tokens of A and B, and a mask.
    """
    bounds = np.append(a_firsts, len(a_ends))
    starts = np.unique(np.concatenate([a_firsts, np.arange(0, len(a_ends), STRIDE)]))
    a, stop = starts[starts < bounds[-1]], None
    stop = np.append(a[1:], len(a_ends))
    b = np.searchsorted(b_ends, np.concatenate(([0], a_ends))[a], side="right")
    linked_a = np.full(len(a_ends) + len(b_ends), -1, np.int32)
    cut = np.zeros(len(linked_a), bool)
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        linked_a[a + b] = a
        cut[a + b] = a_end == b_end
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    places = np.flatnonzero(linked_a >= 0)
    linked_a = linked_a[places]
    return linked_a, places - linked_a, cut[places]


class Aligner:
    """Aligns chunks of texts."""

    def __init__(self, a_path: str, b_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a, self.b = ByteTokens(a_path), PieceTokens(b_path)
        self.b_size = len(self.b.bytes)
        # Each id as text with what follows it in a list of groups; ids of B come after those of A.
        self.written = [f"{i}{mark}" for size, marks in ((len(self.a.lengths), ",|"), (self.b_size, ",;"))
                        for i in range(size) for mark in marks]

    def align(self, texts: list[str | None]) -> dict:
        """Counts and digest of each text, the distinct pairs of ids of all, and each link's place among those."""
        a_parts, b_parts = [], []
        for text in texts:
            b_ids = self.b.encode(f" {text}") if text else None
            a_parts.append(self.a.encode(f" {text}") if b_ids is not None else b"")
            b_parts.append(b_ids or b"")
        a_ids, b_ids = (np.frombuffer(b"".join(parts), "<u4") for parts in (a_parts, b_parts))
        a_stops, b_stops = (np.cumsum([len(p) // 4 for p in parts]) for parts in (a_parts, b_parts))
        a_linked, b_linked, cut = merge(np.cumsum(self.a.lengths[a_ids]), np.cumsum(self.b.lengths[b_ids]),
                                        np.concatenate(([0], a_stops[:-1])))
        a_cuts, b_cuts = a_linked[cut], b_linked[cut]
        link_stops = np.searchsorted(a_linked, a_stops)
        group_stops = np.searchsorted(a_cuts, a_stops)
        pairs, links, counts = np.unique(a_ids[a_linked].astype(np.int64) * self.b_size + b_ids[b_linked],
                                         return_inverse=True, return_counts=True)
        return {"n_a": np.diff(a_stops, prepend=0), "n_b": np.diff(b_stops, prepend=0),
                "n_groups": np.diff(group_stops, prepend=0), "n_links": np.diff(link_stops, prepend=0),
                "groups_sha256": self._digests(a_ids, b_ids, a_cuts, b_cuts, a_stops + b_stops),
                "pairs": pairs, "counts": counts, "links": links.astype("<u2" if len(pairs) <= 1 << 16 else "<u4").tobytes()}

    def _digests(self, a_ids: np.ndarray, b_ids: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray, stops: np.ndarray) -> list[str]:
        """For each document the SHA-256 of its groups, written as ``a1,a2|b1;a3|b2``; empty without tokens."""
        a_last, b_last = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
        a_last[a_cuts], b_last[b_cuts] = 1, 1
        written = np.empty(len(a_ids) + len(b_ids), np.int64)
        written[np.arange(len(a_ids)) + np.concatenate(([0], b_cuts + 1))[np.cumsum(a_last) - a_last]] = a_ids * 2 + a_last
        written[np.arange(len(b_ids)) + (a_cuts + 1)[np.cumsum(b_last) - b_last]] = (
            len(self.a.lengths) * 2 + b_ids * 2 + b_last)
        return [sha256("".join(map(self.written.__getitem__, written[start:stop].tolist()))[:-1].encode()).hexdigest()
                if stop > start else "" for start, stop in zip([0, *stops[:-1].tolist()], stops.tolist(), strict=True)]


@lru_cache(maxsize=1)
def _aligner(a_path: str, b_path: str) -> Aligner:
    """The aligner of this Python worker; it outlives a task, with the words that it remembers."""
    return Aligner(a_path, b_path)


def align_tokens(documents: DataFrame, a_path: str, b_path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """How the tokens of a byte-level BPE (A) and a SentencePiece tokenizer (B) relate in each whole text.

    Both encode the text after a blank. Returns ``id``; ``n_a`` and ``n_b``,
    tokens; ``n_groups`` and ``n_links``; ``n_best``, links to the id of A that
    is linked most often to their id of B in the corpus, ties included;
    ``count_sum``, how often their pairs of ids are linked in the corpus, over
    all links; and ``groups_sha256``. Null and empty texts, and those that B
    changes, have no tokens: counts of 0 and an empty digest. Repeated rows are
    all kept and count each time. Other columns are ignored.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    per_document = ["n_a", "n_b", "n_groups", "n_links"]
    chunk_kind = (f"chunk long, ids array<{kind}>, " + ", ".join(f"{name} array<long>" for name in per_document)
                  + ", groups_sha256 array<string>, pairs array<long>, counts array<long>, links binary")
    chunk_schema = to_arrow_schema(StructType.fromDDL(chunk_kind))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number, ids, texts, size = _aligner(a_path, b_path), TaskContext.get().partitionId() << 32, [], [], 0

        def chunk() -> pa.RecordBatch:
            found = {name: values.tolist() if isinstance(values, np.ndarray) else values
                     for name, values in aligner.align(texts).items()}
            return pa.RecordBatch.from_pylist([{"chunk": number, "ids": ids, **found}], chunk_schema)

        for batch in batches:
            for key, text in zip(batch["id"], batch["text"], strict=True):
                ids.append(key.as_py())
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= CHUNK_CHARS:
                    yield chunk()
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield chunk()

    chunks = stage(rows.mapInArrow(align, chunk_kind), "token-links")
    pairs = chunks.select("chunk", F.explode(F.arrays_zip("pairs", "counts")).alias("p")).select("chunk", "p.pairs", "p.counts")
    total = pairs.groupBy("pairs").agg(F.sum("counts").alias("total"))
    b_size = SentencePieceProcessor(model_file=b_path).get_piece_size()
    # An id of B has at most as many pairs as A has ids.
    of_b = Window.partitionBy(F.col("pairs") % b_size)
    total = stage(total.withColumn("best", F.col("total") == F.max("total").over(of_b)), "pair-counts")
    known = (pairs.select("chunk", "pairs").join(total, "pairs").groupBy("chunk")
                  .agg(F.sort_array(F.collect_list(F.struct("pairs", "total", "best"))).alias("known"))
                  .select("chunk", F.col("known.total").alias("totals"), F.col("known.best").alias("best")))
    columns = ["ids", *per_document, "groups_sha256"]
    out_kind = (f"id {kind}, " + ", ".join(f"{name} long" for name in [*per_document, "n_best", "count_sum"])
                + ", groups_sha256 string")

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i] for name in batch.schema.names}
                values = lambda name: row[name].values.to_numpy(zero_copy_only=False) if row[name].is_valid else np.zeros(0, int)
                totals, best, n_links = values("totals"), values("best"), values("n_links")
                links = np.frombuffer(row["links"].as_py(), "<u2" if len(totals) <= 1 << 16 else "<u4")
                stops = np.cumsum(n_links)
                over = lambda per_link: np.diff(np.concatenate(([0], np.cumsum(per_link)))[np.concatenate(([0], stops))])
                yield pa.RecordBatch.from_arrays(
                    [row["ids"].values, *[row[name].values for name in per_document],
                     pa.array(over(best.astype(np.int64)[links]), pa.int64()), pa.array(over(totals[links]), pa.int64()),
                     row["groups_sha256"].values], schema=out_schema)

    out_schema = to_arrow_schema(StructType.fromDDL(out_kind))
    return chunks.select("chunk", *columns, "links").join(known, "chunk", "left").mapInArrow(sum_up, out_kind)
