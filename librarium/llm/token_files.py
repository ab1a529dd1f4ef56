"""Token ids of all documents in binary files with Elias-Fano document boundaries.

A file holds the ids of a run of documents, one after the other, as a trainer
maps them into memory, and after them the documents' ends. Ends only rise, so
they are kept in Elias-Fano form: the low bits of each as they are, and the
high bits as gaps in unary. That takes about 2 + log2(ids per document) bits a
document instead of 64, and any end is still read directly, by a search for
the i-th set bit that starts from a sample.

Layout, all little-endian: ids of 2 or 4 bytes; low bits, packed; high bits;
samples of the high bits (4 bytes each); document ids, in Arrow's stream
format; and a footer of fixed size with the counts and places of these parts.

Files are written where the rows are, each under a name of its own, and listed
in a table that Spark commits. A task that runs twice leaves a file that no
list names, so readers always see each document once.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from librarium.llm.workers import releasing
from librarium.session import new_shared_dir, stage

MAGIC = b"TOKENS01"
#: Magic, bytes per id, low bits per end, documents, ids, and where low bits, high bits, samples and keys start.
FOOTER = struct.Struct("<8sII6Q")
#: Set bits between samples of the high bits.
SAMPLE_EVERY = 256
#: Ids after which a file ends (with its last document whole).
FILE_IDS = 32_000_000


# ---------------------------------------------------------------- Elias-Fano

class EliasFano:
    """Rising numbers in near-minimal space, each readable on its own."""

    def __init__(self, low_bits: int, n: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.low_bits, self.n, self.low, self.high, self.samples = low_bits, n, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode numbers of 0 or more that never fall."""
        values, n = np.asarray(values, np.int64), len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        low = values[:, None] >> np.arange(low_bits) & 1
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(low_bits, n, np.packbits(low.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), ones[::SAMPLE_EVERY].astype("<u4"))

    def select(self, i: int) -> int:
        """The i-th number."""
        place, wanted = int(self.samples[i // SAMPLE_EVERY]), i % SAMPLE_EVERY
        byte = place >> 3
        bits = int(self.high[byte]) >> (place & 7) << (place & 7)
        while (ones := bits.bit_count()) <= wanted:
            wanted, byte = wanted - ones, byte + 1
            bits = int(self.high[byte])
        for _ in range(wanted):
            bits &= bits - 1
        one = byte * 8 + (bits & -bits).bit_length() - 1
        first = i * self.low_bits
        word = int.from_bytes(self.low[first >> 3:(first + self.low_bits + 7) >> 3].tobytes(), "little")
        return (one - i) << self.low_bits | word >> (first & 7) & (1 << self.low_bits) - 1

    def decode(self) -> np.ndarray:
        """All numbers."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n]
        low = np.unpackbits(self.low, count=self.n * self.low_bits, bitorder="little").reshape(self.n, self.low_bits)
        return ((ones - np.arange(self.n)) << self.low_bits) + low @ (1 << np.arange(self.low_bits))


# ---------------------------------------------------------------- encoding

class TextEncoder:
    """A byte-level BPE tokenizer that remembers the ids of the words it has seen.

    Such a tokenizer splits text before each run of white space, or before its
    last blank, and between letters and punctuation, and never joins ids over a
    split. So a text's ids are those of
    its pieces in turn, and most pieces are words that have come before.
    """

    #: Words that are remembered: about 70 MB at most. More of them save no time.
    MEMO_SIZE = 400_000
    #: Latin words without the punctuation after them, other runs without white space, and white space.
    _PIECE = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[\s.,;:!?]|\Z)| ?\S+|\s+(?!\S)|\s+")
    #: Characters that patterns disagree about as white space: texts with these are encoded whole.
    _UNSURE = re.compile("[\x1c-\x1f\x85\u180e\u200b\ufeff]")

    def __init__(self, path: str, dtype: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.dtype, self.memo = Tokenizer.from_file(path), dtype, {}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        split = self.tokenizer.pre_tokenizer
        self.splits = (type(split).__name__ == "ByteLevel" and not split.add_prefix_space
                       and self.tokenizer.normalizer is None)
        # A byte-level token has one character for each byte.
        self.lengths = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes() for e in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of new pieces. Words after a blank are encoded as one text, which is split by length."""
        words, others = [], []
        for piece in pieces:
            (words if piece[0] == " " and piece[1:].isalpha() else others).append(piece)
        if others:
            self.memo.update(zip(others, self._ids(others), strict=True))
        if words:
            packed = self._ids(["".join(words)])[0]
            ends = np.cumsum(self.lengths[np.frombuffer(packed, self.dtype)])
            size = np.dtype(self.dtype).itemsize
            cuts = ((np.searchsorted(ends, np.cumsum([len(w.encode()) for w in words])) + 1) * size).tolist()
            self.memo.update({w: packed[a:b] for w, a, b in zip(words, [0, *cuts], cuts, strict=False)})

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text, packed."""
        text = text or ""
        if not self.splits or self._UNSURE.search(text) or any(s in text for s in self.special):
            return self._ids([text])[0]
        pieces = self._PIECE.findall(text)
        if len(self.memo) > self.MEMO_SIZE:
            self.memo.clear()
        ids = list(map(self.memo.get, pieces))
        if None in ids:
            self._learn({piece for piece, known in zip(pieces, ids, strict=True) if known is None})
            ids = map(self.memo.__getitem__, pieces)
        return b"".join(ids)


_ENCODERS: dict[tuple[str, str], TextEncoder] = {}


def encoder(path: str, dtype: str) -> TextEncoder:
    """The encoder of this Python worker; it outlives a task."""
    if (path, dtype) not in _ENCODERS:
        _ENCODERS[path, dtype] = TextEncoder(path, dtype)
    return _ENCODERS[path, dtype]


# ---------------------------------------------------------------- files

def write_file(folder: str, keys: pa.Array, ends: list[int], parts: list[bytes], width: int) -> dict:
    """Write one file; returns its row for the list of files."""
    filesystem, path = fs.FileSystem.from_uri(f"{folder}/{uuid.uuid4().hex}.tokens")
    coded = EliasFano.encode(np.array(ends, np.int64))
    with filesystem.open_output_stream(path) as out:
        for part in parts:
            out.write(part)
        places = []
        for part in (coded.low, coded.high, coded.samples):
            places.append(out.tell())
            out.write(part.tobytes())
        places.append(out.tell())
        table = pa.table({"id": keys})
        with pa.ipc.new_stream(out, table.schema) as writer:
            writer.write_table(table)
        out.write(FOOTER.pack(MAGIC, width, coded.low_bits, len(ends), ends[-1], *places))
    return {"file": f"{folder}/{path.rpartition('/')[2]}", "n_documents": len(ends), "n_ids": ends[-1]}


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, uri: str):
        filesystem, path = fs.FileSystem.from_uri(uri)
        self.source = filesystem.open_input_file(path)
        size = self.source.size()
        magic, self.width, low_bits, self.n, self.n_ids, low, high, samples, keys = FOOTER.unpack(
            self.source.read_at(FOOTER.size, size - FOOTER.size))
        if magic != MAGIC:
            raise ValueError(f"{uri} holds no token ids")
        part = lambda start, end, kind: np.frombuffer(self.source.read_at(end - start, start), kind)
        self.ends = EliasFano(low_bits, self.n, part(low, high, np.uint8), part(high, samples, np.uint8),
                              part(samples, keys, "<u4"))
        self.keys = pa.ipc.open_stream(self.source.read_at(size - FOOTER.size - keys, keys)).read_all()["id"]

    def ids(self, first: int, end: int) -> np.ndarray:
        """Ids from place ``first`` up to ``end`` of the file."""
        return np.frombuffer(self.source.read_at((end - first) * self.width, first * self.width), f"<u{self.width}")

    def document(self, i: int) -> np.ndarray:
        """All ids of the i-th document."""
        return self.ids(self.ends.select(i - 1) if i else 0, self.ends.select(i))


def write_token_files(documents: DataFrame, tokenizer_path: str, end_id: int = 0, id_column: str = "doc_id",
                      text_column: str = "text", as_stored: bool = False) -> DataFrame:
    """Encode whole texts and write them in ascending order of their ids; returns the committed list of files.

    Each document's ids are followed by ``end_id``. A null text counts as
    empty. Documents without an id come first, and those that repeat one stand
    next to each other. With ``as_stored``, documents read from a written table
    stay in the order in which its files hold them, and nothing is shuffled. The list
    has a row per file: ``place`` (files in order of their documents),
    ``first_id``, ``file``, ``n_documents`` and ``n_ids``. Other columns are
    ignored. Ids take 2 bytes where the vocabulary allows it, else 4.
    """
    width = 2 if max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    if as_stored:
        part = F.coalesce(F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("long"), F.lit(0))
        rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), part.alias("part"),
                                F.col("_metadata.file_name").alias("name"), F.col("_metadata.row_index").alias("row"))
    else:
        rows = rows.sort("id").select("id", "text", F.spark_partition_id().cast("long").alias("part"), F.lit("").alias("name"),
                                      F.monotonically_increasing_id().alias("row"))
    kind = rows.schema["id"].dataType.simpleString()
    folder, end = new_shared_dir(documents.sparkSession, "tokens"), np.array([end_id], f"<u{width}").tobytes()

    @releasing
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, start = encoder(tokenizer_path, f"<u{width}").encode, None
        keys, ends, parts, total = [], [], [], 0

        def close() -> pd.DataFrame:
            row = write_file(folder, pa.array(keys), ends, parts, width)
            return pd.DataFrame([{"part": start[0], "name": start[1], "row": start[2], "first_id": keys[0], **row}])

        for batch in batches:
            ids = batch["id"].astype(object).where(batch["id"].notna(), None)
            for key, text, *place in zip(ids, batch["text"], batch["part"], batch["name"], batch["row"], strict=True):
                # A task may read pieces of several stored files; each piece gets files of its own.
                if keys and (total >= FILE_IDS or place != [*start[:2], start[2] + len(keys)]):
                    yield close()
                    keys, ends, parts, total = [], [], [], 0
                start = start if keys else place
                parts += (encode(text), end)
                total += len(parts[-2]) // width + 1
                keys.append(key)
                ends.append(total)
        if keys:
            yield close()

    _make_folder(folder)
    files = stage(rows.mapInPandas(run, f"part long, name string, row long, first_id {kind}, file string, "
                                   "n_documents long, n_ids long"), "token-file-list")
    return files.select(F.struct("part", "name", "row").alias("place"), "first_id", "file", "n_documents", "n_ids")


def _make_folder(uri: str) -> None:
    filesystem, path = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(path, recursive=True)


def read_token_files(files: DataFrame, digest: bool = False) -> DataFrame:
    """The documents of listed files: (id, start, n_ids, ids), or their CRC-32 ``ids_crc32`` in place of ``ids``.

    ``start`` counts the ids of all documents before. The checksum is that of
    the ids as little-endian 32-bit integers.
    """
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("offset", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    @releasing
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, offset in zip(batch["file"], batch["offset"], strict=True):
                file = TokenFile(uri)
                ends = file.ends.decode()
                starts = np.concatenate(([0], ends[:-1]))
                cuts = [*np.flatnonzero(np.diff(ends // 1_000_000, prepend=0)).tolist(), file.n]
                for a, b in zip([0, *cuts], cuts, strict=False):
                    if a == b:
                        continue
                    ids, base = file.ids(starts[a], ends[b - 1]), starts[a]
                    own = [ids[s - base:e - base] for s, e in zip(starts[a:b], ends[a:b], strict=True)]
                    out = {"ids_crc32": [crc32(i.astype("<u4").tobytes()) for i in own]} if digest else {"ids": own}
                    yield pd.DataFrame({"id": file.keys[a:b].to_pylist(), "start": starts[a:b] + offset,
                                        "n_ids": ends[a:b] - starts[a:b], **out})

    kind = files.schema["first_id"].dataType.simpleString()
    last = "ids_crc32 long" if digest else "ids array<long>"
    return placed.select("file", "offset").repartition("file").mapInPandas(run, f"id {kind}, start long, n_ids long, {last}")
