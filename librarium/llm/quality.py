"""Document quality, scored by a factorisation machine.

A document is a sparse vector: its hashed words, the range that each of its
structure statistics falls into, and the same for numeric metadata. The machine
has a weight for each feature and, through low-rank factors, one for each pair
of features: how telling a share of repeated words is depends on the length.
The sum over all pairs equals half the difference between the square of a sum
and a sum of squares, so a score takes time in proportion to the document's
features.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from librarium.llm.labelled import labelled_sample

#: Labelled documents that a model is fitted on at most.
SAMPLE_ROWS = 8_000
WORD_BUCKETS = 1 << 12
#: Ranges that a statistic is cut into.
RANGES = 24
FACTORS = 8

_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_COMMON_MARKS = b".,;:'\"()-?"
_MEMO: dict[str, int] = {}
_MEMO_SIZE = 500_000


def statistics(text: str, words: list[str], counts: Counter) -> list[float]:
    """Structure of a text as numbers of 0 or more."""
    n, size, raw = max(1, len(words)), max(1, len(text)), text.encode("utf-8", "surrogatepass")
    rare_marks = len(raw) - len(raw.translate(None, bytes(set(_MARKS) - set(_COMMON_MARKS))))
    common_marks = len(raw) - len(raw.translate(None, _COMMON_MARKS))
    upper = sum(1 for w in words if len(w) > 1 and w.isupper())
    top = counts.most_common(1)[0][1] if counts else 0
    lines = text.count("\n") + 1
    return [n, size / n, rare_marks / n, common_marks / n, upper / n, len(counts) / n, top / n, n / lines,
            (len(raw) - len(raw.translate(None, b"0123456789"))) / size,
            sum(1 for a, b in zip(words, words[1:], strict=False) if a == b) / n]


def _range_of(value: float | None) -> int:
    """The range of a number on a scale that is fine near 0; the last one is for missing numbers."""
    if value is None or not math.isfinite(value):
        return RANGES - 1
    return min(RANGES - 2, round(2 * math.log2(1 + 32 * max(0.0, value))))


def features(text: str | None, metadata: Sequence[float | None] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the features of a whole text and its metadata."""
    text = text or ""
    words = text.split()
    counts = Counter(words)
    if len(_MEMO) > _MEMO_SIZE:
        _MEMO.clear()
    for word in counts:
        if word not in _MEMO:
            _MEMO[word] = crc32(word.lower().encode("utf-8", "surrogatepass")) % WORD_BUCKETS
    hashed = np.unique(np.fromiter(map(_MEMO.__getitem__, counts), np.int32, len(counts)))
    numbers = [*statistics(text, words, counts), *metadata]
    ranges = np.array([WORD_BUCKETS + i * RANGES + _range_of(v) for i, v in enumerate(numbers)], np.int32)
    values = np.concatenate((np.full(len(hashed), 1 / math.sqrt(max(1, len(hashed)))), np.ones(len(ranges))))
    return np.concatenate((hashed, ranges)), values.astype(np.float32)


@dataclass
class QualityModel:
    """Bias, weights and factors of the machine, and the metadata columns that it reads."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()

    def score(self, places: np.ndarray, values: np.ndarray) -> float:
        """Probability of good quality, in time linear in the number of features."""
        own = self.factors[places] * values[:, None]
        pairs = (own.sum(0) ** 2 - (own ** 2).sum(0)).sum() / 2
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.bias + float(self.weights[places] @ values) + float(pairs)))))


def _train(places: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, size: int,
           epochs: int = 12, batch: int = 128, rate: float = 0.02, decay: float = 1e-4) -> tuple:
    """Fit the machine to log loss with Adam on small batches; the last column holds the plain weights."""
    random = np.random.default_rng(11)
    table = np.concatenate((random.normal(0, 0.02, (size, FACTORS)), np.zeros((size, 1))), axis=1)
    share = float(np.clip(labels.mean(), 0.001, 0.999))
    bias, first, second, step = math.log(share / (1 - share)), np.zeros_like(table), np.zeros_like(table), 0
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            at, x = np.concatenate([places[r] for r in rows]), np.concatenate([values[r] for r in rows])[:, None]
            lengths = np.array([len(places[r]) for r in rows])
            begins = np.concatenate(([0], np.cumsum(lengths)[:-1]))
            own = table[at] * x
            sums = np.add.reduceat(own, begins)
            squares = np.add.reduceat(own[:, :-1] ** 2, begins).sum(1)
            margin = bias + sums[:, -1] + ((sums[:, :-1] ** 2).sum(1) - squares) / 2
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[rows]
            slope = np.repeat(sums, lengths, axis=0) - own
            slope[:, -1] = 1
            slope *= x * np.repeat(error, lengths)[:, None] / len(rows)
            gradient = np.stack([np.bincount(at, slope[:, k], size) for k in range(FACTORS + 1)], axis=1) + decay * table
            step += 1
            first += 0.1 * (gradient - first)
            second += 0.001 * (gradient ** 2 - second)
            table -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
            bias -= rate * float(error.mean())
    return bias, table[:, -1].copy(), table[:, :-1].copy()


def _rows(documents: DataFrame, id_column: str, text_column: str, metadata: Sequence[str]) -> DataFrame:
    numbers = F.array(*[F.col(c).cast("double") for c in metadata]) if metadata else F.array().cast("array<double>")
    return documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), numbers.alias("metadata"))


def fit(documents: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), sample_rows: int = SAMPLE_ROWS,
        id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> QualityModel:
    """Fit a model on the labelled documents, at most ``sample_rows`` of them.

    ``metadata`` names numeric columns of the documents. Labels other than 0
    and 1 and labels without a document are ignored; without any, all scores
    are one half.
    """
    sample = labelled_sample(_rows(documents, id_column, text_column, metadata), labels, sample_rows, id_column, label_column)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t, m) for t, m in zip(batch["text"], batch["metadata"], strict=True)]
            yield pd.DataFrame({"label": batch["label"], "places": [f[0] for f in found], "values": [f[1] for f in found]})

    rows = sample.mapInPandas(run, "label int, places array<int>, values array<float>").toPandas()
    size = WORD_BUCKETS + (len(statistics("", [], Counter())) + len(metadata)) * RANGES
    if rows.empty:
        return QualityModel(0.0, np.zeros(size), np.zeros((size, FACTORS)), tuple(metadata))
    fitted = _train(list(rows["places"]), list(rows["values"]), rows["label"].to_numpy(float), size)
    return QualityModel(*fitted, tuple(metadata))


def score(documents: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) for every row: the probability that the whole text is good, from 0 to 1.

    Null and empty texts are scored by their statistics, which are 0. Equal
    rows get equal scores. Columns besides the model's metadata are ignored.
    """
    rows = _rows(documents, id_column, text_column, model.metadata)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "score": [
                model.score(*features(t, m)) for t, m in zip(batch["text"], batch["metadata"], strict=True)]})

    return rows.mapInPandas(run, f"id {rows.schema['id'].dataType.simpleString()}, score double")
