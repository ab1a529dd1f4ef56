"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A document's 64-bit fingerprint holds the majority bits of its word shingles'
hashes. Two fingerprints link when few bits differ. Candidates are found
without comparing all pairs:

* The 23-bit Golay code is perfect with radius 3, so every 23-bit word lies
  within 4 bits of 1 to 6 code words (5.3 on average), and two words that
  differ in at most 2 bits have one of these in common: the code word nearest
  to a word half-way between them.
* A fingerprint is cut into segments A and B of 23 bits and C of 18. If 4 bits
  differ, either A and B differ in at most 2 each, and the pair shares a code
  word in both; or one of them differs in 3 or more, which leaves one bit for
  the other 41 bits, and the pair agrees on one half of those.

So every pair within 4 bits meets under a key of 20 bits or more, where its
distance is checked. Equal fingerprints are joined once, whatever the number
of their documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from librarium.llm.workers import releasing
from librarium.operators.components import connected_components
from librarium.session import stage

SEED = 42
#: The code's generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
CODE_BITS, CHECK_BITS = 23, 11
#: The keys cover pairs of up to so many differing bits.
MOST_BITS = 4

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_HASHES_AT_ONCE = 1 << 16
#: Set bits are counted by byte value: where each of a hash's 8 bytes is tallied, and the bits of each value.
_BYTE_PLACES = np.arange(0, 2048, 256)
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of ``text``: bit i is set if it is set in over half the shingle hashes.

    Words are runs without ASCII white space, with A-Z lower-cased. A text of
    fewer words than ``shingle`` counts as one shingle; one without words,
    null included, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[:max(1, len(words) - shingle + 1)].tolist()
    ends = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    tally = np.zeros((8, 256), np.int64)
    for i in range(0, len(starts), _HASHES_AT_ONCE):
        part = slice(i, i + _HASHES_AT_ONCE)
        hashes = b"".join([xxh64_digest(line[a:b], SEED) for a, b in zip(starts[part], ends[part], strict=True)])
        places = np.frombuffer(hashes, np.uint8).reshape(-1, 8) + _BYTE_PLACES
        tally += np.bincount(places.ravel(), minlength=tally.size).reshape(tally.shape)
    return int.from_bytes(np.packbits(2 * (tally @ _BYTE_BITS) > len(starts)).tobytes())


def _syndrome(words: np.ndarray) -> np.ndarray:
    """The remainder of 23-bit words by the generator; 0 for code words."""
    words = words.copy()
    for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - CHECK_BITS), 0)
    return words


@cache
def _error_patterns() -> np.ndarray:
    """For each remainder the patterns of up to 4 bits that lead to a code word; -1 fills up."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(CODE_BITS), n)])
    table = np.full((1 << CHECK_BITS, 6), -1)
    for pattern, remainder in zip(patterns.tolist(), _syndrome(patterns).tolist(), strict=True):
        table[remainder, np.argmax(table[remainder] < 0)] = pattern
    return table


def _codewords(words: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of the code words within 4 bits of each word, -1 where there are fewer than 6."""
    errors = _error_patterns()[_syndrome(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> CHECK_BITS)


def keys_of(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) for all keys of each fingerprint; pairs within 4 bits share one or more."""
    bits = fingerprints.astype(np.int64)
    a, b, c = bits & 0x7FFFFF, bits >> 23 & 0x7FFFFF, bits >> 46 & 0x3FFFF
    in_a, in_b = _codewords(a), _codewords(b)
    both = np.where((in_a[:, :, None] >= 0) & (in_b[:, None, :] >= 0), in_a[:, :, None] << 12 | in_b[:, None, :], -1)
    low, high = 0xFFFFF, 0x7
    halves = np.stack([a & low | 1 << 24, c << 3 | a >> 20 & high | 2 << 24,
                       b & low | 3 << 24, c << 3 | b >> 20 & high | 4 << 24], axis=1)
    keys = np.concatenate([both.reshape(len(bits), -1), halves], axis=1)
    rows, columns = np.nonzero(keys >= 0)
    return rows, keys[rows, columns]


def add_fingerprints(documents: DataFrame, shingle: int, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """(id, fingerprint) for every row; the fingerprint's 64 bits are a signed long."""
    @releasing
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"id": batch["id"], "fingerprint": prints.view(np.int64)})

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInPandas(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def linked_fingerprints(prints: DataFrame, most_bits: int) -> DataFrame:
    """(a, b), a < b: distinct fingerprints that differ in at most ``most_bits`` bits."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"the keys find pairs of up to {MOST_BITS} differing bits")

    @releasing
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            rows, keys = keys_of(values)
            yield pd.DataFrame({"key": keys.astype(np.int32), "fingerprint": values[rows]})

    keyed = prints.select("fingerprint").distinct().mapInPandas(run, "key int, fingerprint long")
    left, right = keyed.toDF("key", "a"), keyed.toDF("key", "b")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits)
    # A fingerprint has some 30 keys, which Spark's estimate of sizes leaves out: it would broadcast them all.
    return left.join(right.hint("merge"), (left["key"] == right["key"]) & near).select("a", "b").distinct()


def near_duplicates(documents: DataFrame, shingle: int = 4, most_bits: int = 4, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """(id, fingerprint, component): each document's fingerprint and group of near-duplicates.

    Documents are linked when their fingerprints differ in at most
    ``most_bits`` bits; ``component`` is the smallest id that a document
    reaches over links, its own included. Texts without words, null among
    them, share fingerprint 0 and are linked like others. Every input row has
    one result row; rows without an id take part but never name a component.
    Other columns are ignored.
    """
    prints = stage(add_fingerprints(documents, shingle, id_column, text_column), "fingerprints")
    least = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    groups = connected_components(linked_fingerprints(prints, most_bits), "a", "b")
    grouped = stage(least.join(groups.toDF("fingerprint", "root"), "fingerprint", "left")
                         .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")), "groups")
    names = grouped.groupBy("root").agg(F.min("least").alias("component"))
    named = grouped.join(names, "root").select("fingerprint", "component")
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component")
