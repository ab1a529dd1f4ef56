"""Rules that keep documents which read more like trusted texts than like the corpus as a whole.

Words and pairs of neighbouring words are hashed into buckets. Two
multinomials say how often trusted texts and the whole corpus use each bucket.
A document's score is its log-likelihood ratio under the two, divided by the
number of its n-grams, so that length does not matter. Documents from a fixed
score on are kept: no row is drawn by chance, and reruns agree. Before that,
texts that are very short or mostly repeat themselves fail.

All steps are SQL functions. Counting n-grams shuffles at most a row per task
and bucket, and judging shuffles nothing: the weights of all buckets, whose
number is fixed, are part of the plan.
"""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets that n-grams are hashed into.
BUCKETS = 16_384
#: Score from which documents are kept. Trusted texts score about 0 or more; -0.07 means
#: n-grams that are on average 7 % rarer in trusted texts than in the corpus.
LEAST_SCORE = -0.07
#: Words that a document has at least, and the percentage of them that may stand in repeated windows.
LEAST_WORDS, MOST_REPEATED = 20, 30
#: Words in a window.
WINDOW = 8
BLANKS, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"


def _without(text: Column, characters: str) -> Column:
    return reduce(lambda left, c: F.replace(left, F.lit(c), F.lit("")), characters, text)


def _next_to(values: str, distance: int, combine) -> Column:
    """``combine`` applied to each element and the one ``distance`` places on, which is null at the end."""
    return F.zip_with(F.col(values), F.slice(F.col(values), distance + 1, F.size(values)), combine)


def _both(first: Column, second: Column) -> Column:
    return F.xxhash64(first, second)


def _hashed(documents: DataFrame, text: Column) -> DataFrame:
    """``documents`` with ``words``, the hash of each word, and ``pairs``, of each word and the next."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    hashed = documents.withColumn("words", F.transform(words, lambda word: F.xxhash64(word)))
    return hashed.withColumn("pairs", _next_to("words", 1, _both))


def _repeated_words(hashed: DataFrame) -> DataFrame:
    """``hashed`` with ``n_repeat_words``: words inside windows that stand twice or more in the text."""
    windows = hashed.withColumn("fours", _next_to("pairs", 2, _both)).withColumn(
        "windows", F.slice(_next_to("fours", 4, _both), 1, F.greatest(F.size("words") - WINDOW + 1, F.lit(0))))
    # Only texts with repeats go on: their windows in order, so that equal ones are neighbours.
    ordered = F.sort_array(F.transform("windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
    windows = windows.withColumn("ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ordered))
    equal = _next_to("ordered", 1, lambda a, b: F.when(a["window"] == b["window"], F.array(a["at"], b["at"])))
    windows = windows.withColumn("places", F.sort_array(F.array_distinct(F.flatten(F.array_compact(equal)))))
    covered = _next_to("places", 1, lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda sum_, words: sum_ + words)
    return windows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop(
        "fours", "windows", "ordered", "places")


def _bucket(hash_: Column) -> Column:
    return F.pmod(hash_, F.lit(BUCKETS)).cast("int")


def _bucket_counts(texts: DataFrame, text_column: str) -> list[int]:
    """How many n-grams of all texts fall into each bucket."""
    hashed = _hashed(texts.select(F.col(text_column).alias("text")), F.col("text"))
    ngrams = F.concat("words", F.slice("pairs", 1, F.greatest(F.size("words") - 1, F.lit(0))))
    counts = [0] * BUCKETS
    for row in hashed.select(F.explode(ngrams).alias("ngram")).groupBy(_bucket(F.col("ngram")).alias("bucket")).count().collect():
        counts[row["bucket"]] = row["count"]
    return counts


def fit(trusted: DataFrame, corpus: DataFrame, text_column: str = "text") -> list[float]:
    """For each bucket, the log of how much likelier it is in trusted texts than in the corpus.

    All texts of both count in full. As many n-grams as there are buckets are
    added to the trusted ones in the corpus's own proportions, so that little
    evidence gives weights near 0; without any trusted words, all are 0.
    """
    in_trusted, in_corpus = _bucket_counts(trusted, text_column), _bucket_counts(corpus, text_column)
    everything = sum(in_corpus) + BUCKETS
    shares = [(n + 1) / everything for n in in_corpus]
    total = sum(in_trusted) + BUCKETS
    return [round(log((n + BUCKETS * share) / (total * share)), 6) for n, share in zip(in_trusted, shares, strict=True)]


def judge(documents: DataFrame, weights: list[float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Statistics and verdict for every row, by its whole text.

    Returns ``id``; ``n_words``, runs without ASCII white space; ``word_chars``,
    their characters; ``n_symbols``; ``n_dup_lines``, lines with words that equal
    an earlier line; ``n_repeat_words``; ``base_failed``; ``score``; and ``kept``.
    A null text counts as empty: it has no words, scores 0 and fails. Equal
    texts get equal results. Other columns are ignored.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    text, long_ = F.col("text"), lambda number: number.cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select("id", "text", long_(F.length(_without(text, BLANKS))).alias("word_chars"),
                       long_(F.octet_length(text) - F.octet_length(_without(text, SYMBOLS))).alias("n_symbols"), lines.alias("lines"))
    rows = rows.withColumn("n_dup_lines", long_(F.size("lines") - F.size(F.array_distinct("lines")))).drop("lines")
    rows = _repeated_words(_hashed(rows, text).drop("text")).withColumn("n_words", long_(F.size("words")))
    # A long text, not a long list of numbers: the optimizer turns it into one array.
    table = F.split(F.lit(",".join(map(str, weights))), ",").cast("array<double>")
    total = lambda hashes, start: F.aggregate(hashes, start, lambda sum_, hash_: sum_ + F.get(table, _bucket(hash_)))
    pairs = F.slice("pairs", 1, F.greatest(F.size("words") - 1, F.lit(0)))
    score = F.when(F.col("n_words") > 0, total(pairs, total(F.col("words"), F.lit(0.0))) / (2 * F.col("n_words") - 1))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = rows.withColumn("base_failed", failed).withColumn("score", F.coalesce(score, F.lit(0.0)))
    return judged.select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score",
                         (~F.col("base_failed") & (F.col("score") >= LEAST_SCORE)).alias("kept"))
