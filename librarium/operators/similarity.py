"""Near-duplicate titles: book pairs whose title word sets have Jaccard >= 0.8.

An exact set-similarity join with prefix filtering, on Spark:

1. Each title becomes its set of folded words; books with identical sets are
   grouped, so copies are compared once.
2. Words are ranked rarest first over the distinct sets. Two sets with
   Jaccard >= t share k words among the first ``n - ceil(t * n) + k`` words of
   each (the prefix), so only sets that share k prefix words are candidates.
   One common word would bring together a share of all titles, and the pairs to
   check would grow with the square of the catalog; three words rarely do.
3. Candidates are verified with the exact intersection size where they meet, so
   that only true pairs are passed on. Pairs of sets expand to pairs of books;
   books with the same set pair up with Jaccard 1.

Nothing is sampled: every true pair is found.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from librarium.functions.text import fold
from librarium.operators.components import connected_components
from librarium.session import stage

# Title words are split on Unicode white space.
WORD_SPLIT = r"(?U)\s+"
#: Words that two titles must share among their rarest to be compared.
TOGETHER = 3


def set_id(words: str = "words") -> Column:
    """A collision-free id of a sorted word set: words hold no white space, so joining
    them with one space is injective, and SHA-256 of that text identifies the set."""
    return F.sha2(F.concat_ws(" ", F.col(words)), 256)


def title_words(catalog: DataFrame, split: str = WORD_SPLIT) -> DataFrame:
    """(book_id, book_title, words): the distinct folded words of each non-empty title, sorted."""
    words = F.array_sort(F.array_distinct(F.filter(F.split(fold("book_title"), split), lambda w: w != "")))
    return (catalog.where(F.col("book_title").isNotNull())
                   .select("book_id", "book_title", words.alias("words"))
                   .where(F.size("words") > 0))


def word_sets(books: DataFrame) -> DataFrame:
    """Each distinct word set once: (words, copies, set_id, n)."""
    return (books.groupBy("words").agg(F.count(F.lit(1)).alias("copies"))
                 .withColumn("set_id", set_id())
                 .withColumn("n", F.size("words")))


def prefix_keys(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """(key, words, n): different word sets with Jaccard at least ``threshold`` have a key in common."""
    num, den = threshold.numerator, threshold.denominator
    # Different sets can only be linked if the smaller one has n words with n / (n + 1) >= t.
    least = -(-num // max(1, den - num))
    together = min(TOGETHER, -(-least * num // den))
    words = sets.where(F.col("n") >= least).select("words", F.explode("words").alias("word"))
    spread = words.groupBy("word").agg(F.count(F.lit(1)).alias("sets"))
    ranked = (words.join(spread, "word").groupBy("words")
                   .agg(F.array_sort(F.collect_list(F.struct("sets", "word")))["word"].alias("ranked")))
    # Prefix length n - ceil(t*n) + together, with ceil computed exactly in integers.
    n = F.size("words")
    prefix_len = (n - F.floor((n * num + den - 1) / den) + together).cast("int")
    keyed = ranked.select("words", F.slice("ranked", 1, prefix_len).alias("rest"), F.array().cast("array<string>").alias("key"))
    for _ in range(together):
        keyed = (keyed.select("words", "rest", "key", F.posexplode("rest").alias("at", "word"))
                      .select("words", F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
                              F.concat("key", F.array("word")).alias("key")))
    # Keys that differ may have the same hash: that only adds a pair to check.
    return keyed.select(F.xxhash64("key").alias("key"), "words", n.alias("n"))


def similar_sets(sets: DataFrame, threshold: float | str = "0.8") -> DataFrame:
    """Pairs (sa, sb, jaccard) of different word sets with Jaccard at least ``threshold``."""
    t = Fraction(str(threshold))
    num, den = t.numerator, t.denominator
    keyed = prefix_keys(sets, t)
    inter = F.size(F.array_intersect("wa", "wb"))
    union = F.col("na") + F.col("nb") - inter
    near = ((F.col("wa") < F.col("wb")) & (F.col("na") * num <= F.col("nb") * den) & (F.col("nb") * num <= F.col("na") * den)
            & (inter * den >= union * num))
    return (keyed.toDF("key", "wa", "na").join(keyed.toDF("key", "wb", "nb"), "key").where(near)
                 .select(set_id("wa").alias("sa"), set_id("wb").alias("sb"), (inter / union).cast(T.DoubleType()).alias("jaccard"))
                 .distinct())


def near_duplicate_titles(catalog: DataFrame, threshold: float | str = "0.8") -> DataFrame:
    """Pairs (book_id_a < book_id_b) with title-word Jaccard at least ``threshold``."""
    books = title_words(catalog)
    sets = word_sets(books)
    verified = similar_sets(sets, threshold)
    members = books.select("book_id", set_id().alias("set_id"))
    # Pairs across two different word sets.
    ma = members.select(F.col("set_id").alias("sa"), F.col("book_id").alias("ba"))
    mb = members.select(F.col("set_id").alias("sb"), F.col("book_id").alias("bb"))
    across = verified.join(ma, "sa").join(mb, "sb").select("ba", "bb", "jaccard")
    # Pairs inside one word set (identical words): Jaccard 1.
    shared = sets.where(F.col("copies") > 1).select("set_id")
    inside_members = members.join(shared, "set_id")
    ia = inside_members.select("set_id", F.col("book_id").alias("ba"))
    ib = inside_members.select("set_id", F.col("book_id").alias("bb"))
    inside = (ia.join(ib, "set_id").where(F.col("ba") < F.col("bb"))
                .select("ba", "bb", F.lit(1.0).alias("jaccard")))
    pairs = across.unionByName(inside)
    return pairs.select(F.least("ba", "bb").alias("book_id_a"), F.greatest("ba", "bb").alias("book_id_b"), "jaccard")


def near_duplicate_title_groups(catalog: DataFrame, threshold: float | str = "0.8") -> DataFrame:
    """Groups of at least two books linked, directly or not, by near-equal titles: one row per group.

    Only distinct word sets are compared and linked; a title that very many
    books share is one set, and its books are only counted.
    """
    books = title_words(catalog, split=r"\s+")
    titles = stage(books.groupBy("book_title", "words").agg(F.count(F.lit(1)).alias("books"))
                        .withColumn("set_id", set_id()), "titles")
    groups = connected_components(similar_sets(word_sets(titles), threshold), "sa", "sb")
    return (titles.join(groups, titles["set_id"] == groups["node"], "left")
                  .groupBy(F.coalesce("component", "set_id").alias("group"))
                  .agg(F.min("book_title").alias("title"), F.sum("books").alias("book_count"),
                       F.count(F.lit(1)).alias("title_count"))
                  .where("book_count >= 2").drop("group"))
