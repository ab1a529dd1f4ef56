"""Catalog search by title, author, publisher, search key and genre.

Literal terms match as substrings once both sides are folded (lower case, no
accents); ``%`` and ``_`` are literal. With ``wildcards=True`` terms are SQL
patterns matched ignoring case but not accents. Empty or missing terms are
skipped. Results are the ``limit`` matches with the smallest ``book_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from librarium.functions.text import contains_folded, fold
from librarium.session import stage
from librarium.sources.schema import BOOK_COLUMNS

DEFAULT_LIMIT = 1000

# Escape character for wildcard patterns: a control character that search
# terms do not carry, so a backslash in a term stays literal.
PATTERN_ESCAPE = "\u0001"


def _pattern_match(col: Column, pattern: str) -> Column:
    """``col`` contains a match of ``pattern``, ignoring case."""
    return F.like(F.lower(col), F.lit(f"%{pattern.lower()}%"), F.lit(PATTERN_ESCAPE))


def _term_filter(col: Column, term: str, wildcards: bool, listed: bool) -> Column:
    def one(value: Column) -> Column:
        return _pattern_match(value, term) if wildcards else contains_folded(value, term)
    if listed:
        return F.exists(col, one)
    return one(col)


def search_filter(title: str | None = None, author: str | None = None,
                  publisher: str | None = None, search_key: str | None = None,
                  category: str | None = None, wildcards: bool = False) -> Column:
    """The AND of the given term filters; ``True`` when no term is given."""
    terms = [
        (F.col("book_title"), title, False),
        (F.col("book_authors"), author, True),
        (F.col("publisher"), publisher, False),
        (F.col("search_key"), search_key, False),
        (F.col("categories"), category, True),
    ]
    cond = F.lit(True)
    for col, term, listed in terms:
        if term:
            cond = cond & F.coalesce(_term_filter(col, term, wildcards, listed), F.lit(False))
    return cond


def search_books(catalog: DataFrame, title: str | None = None, author: str | None = None,
                 publisher: str | None = None, search_key: str | None = None,
                 category: str | None = None, wildcards: bool = False,
                 limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Books matching every given term; the ``limit`` smallest ``book_id`` values, 25 columns."""
    cond = search_filter(title, author, publisher, search_key, category, wildcards)
    return (catalog.where(cond)
                   .select(*BOOK_COLUMNS)
                   .orderBy(F.col("book_id").asc())
                   .limit(limit))


def _column_term(col: Column, term: Column, wildcards: Column, listed: bool) -> Column:
    """Per-request match of ``term`` (a column) against a book column."""
    def one(value: Column) -> Column:
        literal = F.contains(fold(value), fold(term))
        pattern = F.like(F.lower(value), F.concat(F.lit("%"), F.lower(term), F.lit("%")),
                         F.lit(PATTERN_ESCAPE))
        return F.when(wildcards, pattern).otherwise(literal)
    matched = F.exists(col, one) if listed else one(col)
    given = term.isNotNull() & (term != F.lit(""))
    return ~given | F.coalesce(matched, F.lit(False))


# --- many requests at once ------------------------------------------------------------

GRAM = 3

# (field name, column, listed): the five searchable fields of a book.
FIELDS = (
    ("title", "book_title", False),
    ("author", "book_authors", True),
    ("publisher", "publisher", False),
    ("key", "search_key", False),
    ("category", "categories", True),
)
REQUEST_TERMS = {"title": "title_term", "author": "author_term", "publisher": "publisher_term",
                 "key": "key_term", "category": "category_term"}


def _grams(text: Column, size: int) -> Column:
    """All substrings of length ``size`` of ``text`` (none when it is shorter)."""
    n = F.length(text) - size + 1
    return F.when(n > 0, F.transform(F.sequence(F.lit(1), n), lambda i: F.substring(text, i, size))) \
            .otherwise(F.array().cast("array<string>"))


def _tagger(field: str, value_name: str, convert):
    """A one-argument lambda for ``transform``: element -> struct(field, converted value).

    (A two-argument lambda would receive the element's index as its second argument.)
    """
    def tag(element: Column) -> Column:
        return F.struct(F.lit(field).alias("field"), convert(element).alias(value_name))
    return tag


def book_values(catalog: DataFrame) -> DataFrame:
    """(book_id, field, text): every folded searchable value of every book."""
    values = []
    for name, col, listed in FIELDS:
        texts = F.col(col) if listed else F.array(F.col(col))
        values.append(F.transform(texts, _tagger(name, "text", fold)))
    return (catalog.select("book_id", F.explode(F.flatten(F.array(*values))).alias("v"))
                   .select("book_id", F.col("v")["field"].alias("field"), F.col("v")["text"].alias("text"))
                   .where(F.col("text").isNotNull()))


def _runs(text: Column) -> Column:
    """The empty run and all runs of up to ``GRAM`` characters of a text."""
    return F.concat(F.array(F.lit("")), *[_grams(text, size) for size in range(1, GRAM + 1)])


def book_gram_index(catalog: DataFrame) -> DataFrame:
    """(field, gram, book_id): the distinct runs of up to three characters in the folded searchable values.

    The empty run stands in every value, so that a term without literal text
    has books to look up as well.
    """
    runs = F.array_distinct(_runs(F.col("text")))
    return book_values(catalog).select("field", F.explode(runs).alias("gram"), "book_id").distinct()


def _given(term: Column) -> Column:
    return term.isNotNull() & (term != F.lit(""))


def request_grams(requests: DataFrame) -> DataFrame:
    """(request_id, field, gram): grams that every match of a request must hold; none for requests without terms.

    A literal term is one run of text; a wildcard pattern has runs between
    ``%`` and ``_``. Folding maps characters one by one, so a run of a match is
    also a substring of the folded value.
    """
    def longest(run: Column) -> Column:
        return F.when(F.length(run) >= GRAM, _grams(run, GRAM)).otherwise(F.array(run))

    parts = []
    for name, term_col in REQUEST_TERMS.items():
        term = F.col(term_col)
        runs = F.when(F.col("wildcards"), F.split(fold(term), "[%_]")).otherwise(F.array(fold(term)))
        tagged = F.transform(F.flatten(F.transform(runs, longest)), _tagger(name, "gram", lambda gram: gram))
        parts.append(F.when(_given(term), tagged).otherwise(F.array().cast("array<struct<field:string,gram:string>>")))
    return requests.select("request_id", F.inline(F.flatten(F.array(*parts)))).distinct()


def _matches() -> Column:
    """Every given term of the request matches the book (columns of both are present)."""
    cond = F.lit(True)
    for name, col, listed in FIELDS:
        cond = cond & _column_term(F.col(col), F.col(REQUEST_TERMS[name]), F.col("wildcards"), listed)
    return cond


def _has_terms() -> Column:
    return F.greatest(*[F.coalesce(_given(F.col(term)), F.lit(False)) for term in REQUEST_TERMS.values()])


def _books_with_grams(catalog: DataFrame) -> DataFrame:
    """Each book's searchable columns and title beside each of its distinct ``book_gram_index`` runs, with nothing shuffled."""
    tagged = []
    for name, col, listed in FIELDS:
        texts = F.transform(F.coalesce(F.col(col) if listed else F.array(col), F.array().cast("array<string>")), fold)
        runs = F.array_distinct(F.flatten(F.transform(F.filter(texts, lambda text: text.isNotNull()), _runs)))
        tagged.append(F.transform(runs, _tagger(name, "gram", lambda gram: gram)))
    return catalog.select("book_id", *[col for _, col, _ in FIELDS], F.inline(F.flatten(F.array(*tagged))))


def _rarest(grams: DataFrame, spread: DataFrame) -> DataFrame:
    """(request_id, field, gram): the gram of each request that the fewest ``books`` hold."""
    return (grams.join(spread, ["field", "gram"], "left").groupBy("request_id")
                 .agg(F.min_by(F.struct("field", "gram"), F.coalesce("books", F.lit(0))).alias("rarest"))
                 .select("request_id", "rarest.*"))


def matching_books(catalog: DataFrame, requests: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Each request with terms beside each book that matches it: the columns of ``requests``, and the searchable ones of the book.

    Each request looks up the rarest of its grams, and the books found there
    are checked exactly. ``index`` is a stored ``book_gram_index``; it may hold
    grams that books no longer have, but must hold all that they have. Without
    one, the requests are sent to the books: these are checked where they are
    read, and only matches are passed on.
    """
    grams = request_grams(requests)
    wanted = grams.select("field", "gram").distinct()
    if index is None:
        spread = (_books_with_grams(catalog).select("field", "gram").join(wanted, ["field", "gram"], "left_semi")
                                            .groupBy("field", "gram").agg(F.count(F.lit(1)).alias("books")))
        asked = stage(requests.join(_rarest(grams, spread), "request_id"), "rarest-grams")
        return _books_with_grams(catalog).join(asked, ["field", "gram"]).where(_matches())
    spread = (index.join(wanted, ["field", "gram"], "left_semi")
                   .groupBy("field", "gram").agg(F.count(F.lit(1)).alias("books")))
    candidates = _rarest(grams, spread).join(index, ["field", "gram"]).select("request_id", "book_id").distinct()
    books = catalog.select("book_id", *[col for _, col, _ in FIELDS])
    return candidates.join(requests, "request_id").join(books, "book_id").where(_matches())


def batch_search(catalog: DataFrame, requests: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """(request_id, book_id, book_title): per request, its ``max_rows`` matches with the smallest ids.

    See ``matching_books`` for how they are found and for ``index``. Requests
    with the same terms are answered once.
    ``row_number() <= max_rows`` per request plans as a window group limit,
    applied before the shuffle as well, so a request matching most books sends
    at most ``max_rows`` rows per task. A request without terms matches every
    book; the books with the smallest ids are numbered once for all of those.
    """
    terms = [*REQUEST_TERMS.values(), "wildcards"]
    asked = requests.where(_has_terms()).select("request_id", "max_rows", F.to_json(F.struct(*terms)).alias("demand"), *terms)
    demands = stage(asked.groupBy(F.col("demand").alias("request_id"), *terms).agg(F.max("max_rows").alias("widest")), "demands")
    found = matching_books(catalog, demands, index).select(F.col("request_id").alias("demand"), "widest", "book_id", "book_title")
    ranked = found.withColumn("_rank", F.row_number().over(Window.partitionBy("demand").orderBy("book_id")))
    ranked = (asked.select("request_id", "max_rows", "demand").join(ranked.where(F.col("_rank") <= F.col("widest")), "demand")
                   .where(F.col("_rank") <= F.col("max_rows")).select("request_id", "book_id", "book_title"))
    open_requests = requests.where(~_has_terms() & (F.col("max_rows") > 0))
    widest = open_requests.agg(F.max("max_rows")).first()[0]
    if widest is None:
        return ranked
    first_books = (catalog.select("book_id", "book_title").orderBy("book_id").limit(widest)
                          .withColumn("place", F.row_number().over(Window.orderBy("book_id"))))
    places = open_requests.select("request_id", F.explode(F.sequence(F.lit(1), "max_rows")).alias("place"))
    return ranked.unionByName(places.join(first_books, "place").select("request_id", "book_id", "book_title"))


def unmet_searches(catalog: DataFrame, requests: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """What readers ask for and the catalog lacks, most wanted first: one row per distinct demand.

    Requests ask for the same when their terms are equal, ignoring case and,
    without wildcards, accents; an empty term counts as none. Each term is
    shown in its smallest spelling, with ``request_count`` and the first and
    last time of asking.
    """
    terms = {name: F.when(_given(F.col(name)), F.col(name)) for name in REQUEST_TERMS.values()}
    wildcards = F.coalesce("wildcards", F.lit(False))
    same = [F.when(wildcards, F.lower(term)).otherwise(fold(term)).alias(name) for name, term in terms.items()]
    demands = stage(requests.select(F.to_json(F.struct(*same, wildcards.alias("wildcards"))).alias("request_id"),
                                    *[term.alias(name) for name, term in terms.items()], wildcards.alias("wildcards"), "requested_at")
                            .groupBy("request_id", "wildcards")
                            .agg(*[F.min(name).alias(name) for name in terms], F.count(F.lit(1)).alias("request_count"),
                                 F.min("requested_at").alias("first_requested_at"),
                                 F.max("requested_at").alias("last_requested_at")), "demands")
    unmet = demands.join(matching_books(catalog, demands, index).select("request_id").distinct(), "request_id", "left_anti")
    if catalog.limit(1).count():
        unmet = unmet.where(_has_terms())
    return (unmet.select(*terms, "wildcards", "request_count", "first_requested_at", "last_requested_at")
                 .orderBy(F.col("request_count").desc()))
