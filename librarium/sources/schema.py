"""Schemas of the catalog and its inputs.

Every reader passes an explicit schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
B = T.BooleanType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampType()
STRINGS = T.ArrayType(S)
IDENTIFIERS = T.ArrayType(T.MapType(S, S))
LINKS = T.MapType(S, S)
RATING = T.DecimalType(3, 2)
MONEY = T.DecimalType(10, 2)


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, nullable) for name, dtype, nullable in fields])


# The 25 stored book columns, in stored order.
BOOK_FIELDS = [
    ("book_id", S, False),
    ("search_key", S, True),
    ("book_title", S, True),
    ("book_subtitle", S, True),
    ("book_authors", STRINGS, True),
    ("book_description", S, True),
    ("industryIdentifiers", IDENTIFIERS, True),
    ("text_readingModes", B, True),
    ("image_readingModes", B, True),
    ("pageCount", I, True),
    ("categories", STRINGS, True),
    ("language", S, True),
    ("imageLinks", LINKS, True),
    ("ratingsCount", I, True),
    ("averageRating", RATING, True),
    ("country", S, True),
    ("saleability", S, True),
    ("isEbook", B, True),
    ("amount_listPrice", MONEY, True),
    ("currencyCode_listPrice", S, True),
    ("amount_retailPrice", MONEY, True),
    ("currencyCode_retailPrice", S, True),
    ("buyLink", S, True),
    ("year", S, True),
    ("publisher", S, True),
]
BOOK_COLUMNS = [name for name, _, _ in BOOK_FIELDS]
BOOK_SCHEMA = _struct(*BOOK_FIELDS)

# The stored catalog: the book columns plus the arrival numbers of the first
# and the latest sighting merged into each row.
CATALOG_FIELDS = BOOK_FIELDS + [("first_seq", L, True), ("last_seq", L, True)]
CATALOG_COLUMNS = [name for name, _, _ in CATALOG_FIELDS]
CATALOG_SCHEMA = _struct(*CATALOG_FIELDS)

# Collection columns; empty rather than NULL in the stored catalog.
COLLECTION_COLUMNS = ["book_authors", "industryIdentifiers", "categories", "imageLinks"]

# Columns the upsert overwrites with the latest sighting; every other book
# column keeps the value of the first sighting.
LATEST_WINS = ["search_key", "book_title"]
FIRST_WINS = [c for c in BOOK_COLUMNS if c not in LATEST_WINS and c != "book_id"]

# Legacy flat layout: collections held as JSON text.
FLAT_SCHEMA = _struct(*[
    (name, S if name in COLLECTION_COLUMNS else dtype, nullable)
    for name, dtype, nullable in BOOK_FIELDS
])

VOLUME_INFO = _struct(
    ("title", S, True),
    ("subtitle", S, True),
    ("authors", STRINGS, True),
    ("description", S, True),
    ("industryIdentifiers", IDENTIFIERS, True),
    ("readingModes", _struct(("text", B, True), ("image", B, True)), True),
    ("pageCount", L, True),
    ("categories", STRINGS, True),
    ("language", S, True),
    ("imageLinks", LINKS, True),
    ("ratingsCount", L, True),
    ("averageRating", D, True),
    ("publishedDate", S, True),
    ("publisher", S, True),
)
PRICE = _struct(("amount", D, True), ("currencyCode", S, True))
SALE_INFO = _struct(
    ("country", S, True),
    ("saleability", S, True),
    ("isEbook", B, True),
    ("listPrice", PRICE, True),
    ("retailPrice", PRICE, True),
    ("buyLink", S, True),
)

# One API item: what a search response lists under ``items``.
ITEM_SCHEMA = _struct(("id", S, True), ("volumeInfo", VOLUME_INFO, True), ("saleInfo", SALE_INFO, True))

# One sighting of a book, in arrival order ``seq``.
VOLUMES_SCHEMA = _struct(
    ("seq", L, False),
    ("search_key", S, False),
    ("id", S, True),
    ("fetched_at", TS, False),
    ("volumeInfo", VOLUME_INFO, True),
    ("saleInfo", SALE_INFO, True),
)

# A sighting mapped to the book columns; numbers keep their source width.
SIGHTING_FIELDS = [("seq", L, False)] + [
    (name, {"pageCount": L, "ratingsCount": L, "averageRating": D,
            "amount_listPrice": D, "amount_retailPrice": D}.get(name, dtype), True)
    for name, dtype, _ in BOOK_FIELDS
]
SIGHTING_COLUMNS = [name for name, _, _ in SIGHTING_FIELDS]
SIGHTING_SCHEMA = _struct(*SIGHTING_FIELDS)

FETCH_RUNS_SCHEMA = _struct(
    ("run_id", L, False),
    ("search_key", S, False),
    ("max_results", I, False),
    ("save", B, False),
    ("requested_at", TS, False),
)

PAGE_LOG_SCHEMA = _struct(
    ("run_id", L, False),
    ("search_key", S, False),
    ("max_results", I, False),
    ("start_index", I, False),
    ("status", I, False),
    ("fetched_at", TS, False),
    ("body", S, False),
)

SEARCH_REQUESTS_SCHEMA = _struct(
    ("request_id", L, False),
    ("title_term", S, True),
    ("author_term", S, True),
    ("publisher_term", S, True),
    ("key_term", S, True),
    ("category_term", S, True),
    ("wildcards", B, False),
    ("max_rows", I, False),
    ("requested_at", TS, False),
)

TABLE_SCHEMAS = {
    "catalog": CATALOG_SCHEMA,
    "catalog_flat": FLAT_SCHEMA,
    "volumes": VOLUMES_SCHEMA,
    "fetch_runs": FETCH_RUNS_SCHEMA,
    "page_log": PAGE_LOG_SCHEMA,
    "search_requests": SEARCH_REQUESTS_SCHEMA,
}
