"""Toxic documents, scored by gradient-boosted trees over a few dense features.

Insults differ by language and change with time, so the lexicon is learned: the
words and word beginnings that labelled toxic documents hold far more often
than clean ones. A document's features are how dense and how strong its lexicon
words are, how many of them stand near a word that addresses the reader, and
its rates of capitals, punctuation and disguised words. Trees are trained on
these features, and isotonic regression turns their output into a probability.

Documents that the trees are trained on get their features from a lexicon
learned without their own fold; otherwise the trees would trust words that
merely recall a training document.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from librarium.llm.labelled import labelled_sample
from librarium.llm.workers import releasing
from librarium.session import stage

#: Labelled documents that a model is fitted on at most; picked by a hash of their id.
SAMPLE_ROWS = 20_000
#: Entries that a lexicon has at most.
LEXICON_SIZE = 5_000
FOLDS = 5
#: Log-likelihood ratio from which a term belongs to the lexicon.
LEAST_EVIDENCE = 12.0
#: Lengths of the word beginnings that count as terms besides whole words.
BEGINNINGS = (4, 5, 6)

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("""you your yours yourself youre ya u du dich dir dein deine deinen ihr euch euer
tu toi te ton ta tes vous votre vos tú ti tus usted ustedes vosotros vuestro""".split())
#: Words on each side of a lexicon word in which a word of SECOND_PERSON counts as near.
NEAR = 4

#: Characters that stand in for letters in disguised words.
DISGUISES = str.maketrans("013457@$", "oieastas")

_WORD = re.compile(r"[^\W_]+(?:[@$*.'-]+[^\W_]+)*")
_PLAIN = re.compile(r"[^\W\d_]+")
_STRETCHED = re.compile(r"(.)\1{2,}")
_MEMO_SIZE = 100_000
#: Counts of terms that a task holds before it passes them on.
_COUNTS_HELD = 50_000


def plain_form(word: str) -> tuple[str, bool]:
    """The word without disguise (stand-ins, inner punctuation, stretched letters), and whether it had any."""
    if _PLAIN.fullmatch(word) and not _STRETCHED.search(word):
        return word, False
    if word.isdigit() or not any(c.isalpha() for c in word):
        return word, False
    bare = _STRETCHED.sub(r"\1", re.sub(r"[*.'-]", "", word.translate(DISGUISES)))
    return bare, True


def terms_of(word: str) -> Iterator[str]:
    """The whole word, and its beginnings with a mark that tells them apart."""
    yield word
    for n in BEGINNINGS:
        if len(word) > n:
            yield word[:n] + "~"


class Lexicon:
    """Weights of terms; remembers the weights of words that it has seen."""

    def __init__(self, weights: dict[str, float]):
        self.weights, self.memo = weights, {}

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "memo": {}}

    def weight(self, word: str) -> tuple[float, bool]:
        """The largest weight of the word's terms (0 if none), and whether the word is disguised."""
        if (known := self.memo.get(word)) is None:
            if len(self.memo) >= _MEMO_SIZE:
                self.memo.clear()
            bare, disguised = plain_form(word)
            known = self.memo[word] = max((self.weights.get(t, 0.0) for t in terms_of(bare)), default=0.0), disguised
        return known

    def features(self, text: str | None) -> list[float]:
        """The dense features of a whole text; all 0 for null and texts without words."""
        text = text or ""
        words = _WORD.findall(text.lower())
        if not words:
            return [0.0] * 9
        known = [self.weight(w) for w in words]
        hits = [i for i, (weight, _) in enumerate(known) if weight > 0]
        strongest = sorted((known[i][0] for i in hits), reverse=True)
        near = sum(any(w in SECOND_PERSON for w in words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
        n, letters = len(words), len(text)
        capitals = len(re.findall(r"[A-ZÀ-ÖØ-Þ]", text))
        marks = sum(map(text.count, "!?*#$%&"))
        return [sum(strongest) / n, math.log1p(sum(strongest)), strongest[0] if hits else 0.0,
                strongest[1] if len(hits) > 1 else 0.0, len(hits) / n, near / n, capitals / letters, marks / letters,
                sum(disguised for _, disguised in known) / n]


@dataclass
class ToxicityModel:
    """Lexicon, trees and calibration. Without examples of both classes only ``share`` is set: that of toxic ones."""

    share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _term_counts(labelled: DataFrame) -> DataFrame:
    """For each term the toxic and clean documents of each fold that hold it; summed per task first."""
    def table(counts: Counter) -> pd.DataFrame:
        terms, labels, folds = zip(*counts, strict=True)
        return pd.DataFrame({"term": terms, "label": labels, "fold": folds, "n": list(counts.values())})

    @releasing
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text, label, fold in zip(batch["text"], batch["label"], batch["fold"], strict=True):
                words = {plain_form(w)[0] for w in _WORD.findall((text or "").lower())}
                counts.update((t, label, fold) for t in {t for w in words for t in terms_of(w)})
                if len(counts) >= _COUNTS_HELD:
                    yield table(counts)
                    counts.clear()
        if counts:
            yield table(counts)

    per_task = labelled.select("text", "label", "fold").mapInPandas(run, "term string, label int, fold int, n long")
    per_fold = [F.sum(F.when((F.col("label") == y) & (F.col("fold") == k), F.col("n")).otherwise(0)).alias(f"{'ct'[y]}{k}")
                for y in (0, 1) for k in range(FOLDS)]
    return per_task.groupBy("term").agg(*per_fold)


def _evidence(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Log-likelihood ratio by which a term's documents are toxic more often than a ``share`` of them; 0 if less often."""
    n = toxic + clean
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = (np.where(toxic > 0, toxic * np.log(toxic / (n * share)), 0)
                 + np.where(clean > 0, clean * np.log(clean / (n * (1 - share))), 0))
    return np.where(toxic > n * share, 2 * ratio, 0)


def _learn_lexicons(labelled: DataFrame, size: int) -> list[Lexicon]:
    """A lexicon from all documents, and one without each fold; each has the ``size`` strongest terms at most."""
    sizes = {(r["label"], r["fold"]): r["count"] for r in labelled.groupBy("label", "fold").count().collect()}
    toxic, clean = (sum(n for (y, _), n in sizes.items() if y == label) for label in (1, 0))
    counts = _term_counts(labelled)
    in_toxic, in_clean = (sum(F.col(f"{c}{k}") for k in range(FOLDS)) for c in "tc")
    excess = in_toxic * F.log(in_toxic / ((in_toxic + in_clean) * (toxic / (toxic + clean))))
    best = counts.where(in_toxic >= 3).orderBy(excess.desc(), "term").limit(size).toPandas()

    def weights(without: int | None) -> Lexicon:
        held = {y: sum(n for (label, fold), n in sizes.items() if label == y and fold != without) for y in (0, 1)}
        t, c = (sum(best[f"{c}{k}"] for k in range(FOLDS) if k != without).to_numpy(float) for c in "tc")
        evidence = _evidence(t, c, held[1] / max(1, sum(held.values())))
        keep = evidence >= LEAST_EVIDENCE
        return Lexicon(dict(zip(best["term"][keep], np.log(evidence[keep]).tolist(), strict=True)))

    return [weights(None), *[weights(k) for k in range(FOLDS)]]


def _featured(documents: DataFrame, lexicons: list[Lexicon]) -> DataFrame:
    """``documents`` with a column ``fold`` in place of ``text`` turned to features by lexicon ``fold + 1``."""
    others = [f for f in documents.schema.fields if f.name != "text"]

    @releasing
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [lexicons[fold + 1].features(text) for text, fold in zip(batch["text"], batch["fold"], strict=True)]
            yield batch.drop(columns="text").assign(dense=rows)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others) + ", dense array<double>"
    return (documents.select(*[f.name for f in others], "text").mapInPandas(run, schema)
                     .withColumn("features", array_to_vector("dense")).drop("dense"))


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, id_column: str = "doc_id",
        text_column: str = "text", label_column: str = "toxic", lexicon_size: int = LEXICON_SIZE) -> ToxicityModel:
    """Fit a model on the labelled documents, at most ``sample_rows`` of them.

    Labels other than 0 and 1 and labels without a document are ignored. The
    lexicon holds the ``lexicon_size`` terms that tell toxic documents best.
    Documents outside the last fold train the trees and those in it calibrate
    them; if it has fewer than 10 of either class, all documents do both.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                             F.pmod(F.xxhash64(F.col(id_column), F.lit("fold")), F.lit(FOLDS)).cast("int").alias("fold"))
    labelled = labelled_sample(texts, labels, sample_rows, id_column, label_column)
    found = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(found) < 2:
        return ToxicityModel(float(1 in found))
    lexicons = _learn_lexicons(labelled, lexicon_size)
    train = stage(_featured(labelled, lexicons).coalesce(4), "toxicity-features")
    last = train.where(F.col("fold") == FOLDS - 1)
    few = last.groupBy("label").count().where("count >= 10").count() < 2
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=7).fit(
        train if few else train.where(F.col("fold") < FOLDS - 1))
    scored = trees.transform(train if few else last).select("label", "probability")
    calibration = IsotonicRegression(featuresCol="probability", featureIndex=1, predictionCol="score").fit(scored)
    return ToxicityModel(found[1] / sum(found.values()), lexicons[0], trees, calibration)


def score(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) for every row: the probability that the whole text is toxic, from 0 to 1.

    Null and empty texts have features of 0 and are scored like others. Equal
    texts get equal scores. Other columns are ignored.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.lit(-1).alias("fold"))
    if model.trees is None:
        return rows.select("id", F.lit(model.share).alias("score"))
    probabilities = model.trees.transform(_featured(rows, [model.lexicon])).select("id", "probability")
    return model.calibration.transform(probabilities).select("id", F.col("score").cast("double").alias("score"))
