"""From sightings of books to catalog rows.

A *sighting* is one nested API record of a book, tagged with the search key
that found it and its arrival number ``seq``. The pipeline is

    flatten_volumes -> validate_books -> to_catalog_types -> merge_into_catalog

The merge is a keyed fold on ``book_id`` in arrival order: ``search_key`` and
``book_title`` come from the latest version, every other column from the
first, NULLs included. It is expressed as one aggregation with ``min_by`` /
``max_by`` on arrival numbers, which is associative and commutative: Spark
pre-aggregates on the map side (a book that holds a third of all sightings
reaches the reducer as one row per map task), replays change nothing, and
merging in batches equals merging at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from librarium.sources.schema import (
    BOOK_COLUMNS,
    CATALOG_COLUMNS,
    CATALOG_SCHEMA,
    FIRST_WINS,
    LATEST_WINS,
)

# Storage limits of the catalog columns: characters for bounded text, UTF-8
# bytes for long text, and numeric ranges.
MAX_KEY_CHARS = 255
MAX_CODE_CHARS = 10
MAX_SALEABILITY_CHARS = 50
MAX_TEXT_BYTES = 65535
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
RATING_LIMIT = 10
PRICE_LIMIT = 100_000_000

# Arrival numbers that one window looks at, at most, where an order over very many sightings is cut up.
SEQ_RANGE = 65_536


def flatten_volumes(volumes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map nested sightings to ``seq`` plus the 25 book columns (source number widths).

    Missing collections become empty; a NULL struct makes its fields NULL.
    Columns named in ``keep`` are passed through after the book columns.
    """
    vi, si = F.col("volumeInfo"), F.col("saleInfo")
    empty_strings = F.array().cast(T.ArrayType(T.StringType()))
    empty_idents = F.array().cast(T.ArrayType(T.MapType(T.StringType(), T.StringType())))
    empty_links = F.create_map().cast(T.MapType(T.StringType(), T.StringType()))
    return volumes.select(
        F.col("seq"),
        F.col("id").alias("book_id"),
        F.col("search_key"),
        vi["title"].alias("book_title"),
        vi["subtitle"].alias("book_subtitle"),
        F.coalesce(vi["authors"], empty_strings).alias("book_authors"),
        vi["description"].alias("book_description"),
        F.coalesce(vi["industryIdentifiers"], empty_idents).alias("industryIdentifiers"),
        vi["readingModes"]["text"].alias("text_readingModes"),
        vi["readingModes"]["image"].alias("image_readingModes"),
        vi["pageCount"].alias("pageCount"),
        F.coalesce(vi["categories"], empty_strings).alias("categories"),
        vi["language"].alias("language"),
        F.coalesce(vi["imageLinks"], empty_links).alias("imageLinks"),
        vi["ratingsCount"].alias("ratingsCount"),
        vi["averageRating"].alias("averageRating"),
        si["country"].alias("country"),
        si["saleability"].alias("saleability"),
        si["isEbook"].alias("isEbook"),
        si["listPrice"]["amount"].alias("amount_listPrice"),
        si["listPrice"]["currencyCode"].alias("currencyCode_listPrice"),
        si["retailPrice"]["amount"].alias("amount_retailPrice"),
        si["retailPrice"]["currencyCode"].alias("currencyCode_retailPrice"),
        si["buyLink"].alias("buyLink"),
        vi["publishedDate"].alias("year"),
        vi["publisher"].alias("publisher"),
        *keep,
    )


def _over(col: str, limit: int) -> Column:
    return F.length(F.col(col)) > limit


def _over_bytes(col: str) -> Column:
    return F.octet_length(F.col(col)) > MAX_TEXT_BYTES


def _outside_int(col: str) -> Column:
    return (F.col(col) < INT_MIN) | (F.col(col) > INT_MAX)


def _too_big(col: str, limit: int) -> Column:
    # Half away from zero, as the stored decimal would be rounded; NaN and
    # infinities compare above every number and are rejected too.
    return F.abs(F.round(F.col(col), 2)) >= limit


def rejection_reasons(extra: Column | None = None) -> Column:
    """Sorted distinct array of the codes that apply to a flattened sighting."""
    checks = [
        ("null_id", F.col("book_id").isNull()),
        ("long_id", _over("book_id", MAX_KEY_CHARS)),
        ("long_key", _over("search_key", MAX_KEY_CHARS)),
        ("long_title", _over("book_title", MAX_KEY_CHARS)),
        ("long_code", _over("language", MAX_CODE_CHARS) | _over("country", MAX_CODE_CHARS)
         | _over("currencyCode_listPrice", MAX_CODE_CHARS) | _over("currencyCode_retailPrice", MAX_CODE_CHARS)
         | _over("saleability", MAX_SALEABILITY_CHARS)),
        ("long_text", _over_bytes("book_subtitle") | _over_bytes("book_description") | _over_bytes("buyLink")
         | _over_bytes("year") | _over_bytes("publisher")),
        ("bad_pages", _outside_int("pageCount")),
        ("bad_ratings_count", _outside_int("ratingsCount")),
        ("bad_rating", _too_big("averageRating", RATING_LIMIT)),
        ("bad_price", _too_big("amount_listPrice", PRICE_LIMIT) | _too_big("amount_retailPrice", PRICE_LIMIT)),
    ]
    codes = [F.when(cond, F.lit(code)) for code, cond in checks]
    if extra is not None:
        codes.append(extra)
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*codes))))


def with_reasons(sightings: DataFrame, extra: Column | None = None) -> DataFrame:
    """Flattened sightings with their ``reasons`` array and ``accepted`` flag."""
    return (sightings.withColumn("reasons", rejection_reasons(extra))
                     .withColumn("accepted", F.size("reasons") == 0))


def validate_books(volumes: DataFrame) -> DataFrame:
    """Per distinct ``seq``: ``book_id``, ``accepted`` and every rejection reason.

    Replays are identical rows, so they are dropped after the checks, on the
    four narrow output columns rather than on whole nested records.
    """
    checked = with_reasons(flatten_volumes(volumes))
    return checked.select("seq", "book_id", "accepted", "reasons").dropDuplicates(["seq"])


def to_catalog_types(accepted: DataFrame) -> DataFrame:
    """Accepted sightings in catalog types, with ``first_seq = last_seq = seq``.

    Counts become int; ratings and amounts are rounded half away from zero
    to two places (validation has already rejected what would not fit).
    """
    cast = {
        "pageCount": T.IntegerType(),
        "ratingsCount": T.IntegerType(),
        "averageRating": T.DecimalType(3, 2),
        "amount_listPrice": T.DecimalType(10, 2),
        "amount_retailPrice": T.DecimalType(10, 2),
    }
    cols = [F.col(c).cast(cast[c]).alias(c) if c in cast else F.col(c) for c in BOOK_COLUMNS]
    return accepted.select(*cols, F.col("seq").alias("first_seq"), F.col("seq").alias("last_seq"))


#: Flags that order the versions of a book: whether its first and its latest version are sightings.
SIGHTED = ("first_sighted", "last_sighted")


def marked(versions: DataFrame, sighted: bool) -> DataFrame:
    """Catalog-typed rows, marked as sightings or as stored rows, which are older than any sighting."""
    return versions.select(*CATALOG_COLUMNS, *[F.lit(sighted).alias(flag) for flag in SIGHTED])


def fold_marked(versions: DataFrame) -> DataFrame:
    """Fold marked versions of books into one marked row per ``book_id``.

    Stored rows come first whatever their arrival numbers, which only order
    sightings. The first version gives every column but ``search_key``,
    ``book_title`` and ``last_seq``, which come from the latest. Folding a part
    of the versions first, or some of them twice, changes nothing.
    """
    first = F.min_by(F.struct(*FIRST_WINS, "first_seq", "first_sighted"), F.struct("first_sighted", "first_seq"))
    latest = F.max_by(F.struct(*LATEST_WINS, "last_seq", "last_sighted"), F.struct("last_sighted", "last_seq"))
    return (versions.groupBy("book_id").agg(first.alias("_first"), latest.alias("_latest"))
                    .select("book_id", "_first.*", "_latest.*").select(*CATALOG_COLUMNS, *SIGHTED))


def fold_versions(sightings: DataFrame) -> DataFrame:
    """Fold catalog-typed sightings into one catalog row per ``book_id``."""
    return fold_marked(marked(sightings, True)).select(*CATALOG_COLUMNS)


def merge_sightings(volumes: DataFrame) -> DataFrame:
    """Fold every accepted sighting of ``volumes`` into catalog rows, without a catalog."""
    checked = with_reasons(flatten_volumes(volumes))
    return fold_versions(to_catalog_types(checked.where("accepted")))


def merge_into_catalog(catalog: DataFrame, accepted: DataFrame) -> DataFrame:
    """Upsert accepted, flattened sightings into ``catalog``; one row per book.

    Stored rows are older than every sighting of the same book, so they are
    the first version; books not sighted come out unchanged.
    """
    versions = marked(catalog, False).unionByName(marked(to_catalog_types(accepted), True))
    return fold_marked(versions).select(*CATALOG_COLUMNS)


def preview_volumes(volumes: DataFrame) -> DataFrame:
    """Sightings as a reader sees them, with defaults for what is missing; one row per row of ``volumes``."""
    info, sale = F.col("volumeInfo"), F.col("saleInfo")
    texts = F.array().cast("array<string>")
    shown = {"book_title": (info["title"], F.lit("Unknown Title")), "book_authors": (info["authors"], texts),
             "publisher": (info["publisher"], F.lit("Unknown")), "publishedDate": (info["publishedDate"], F.lit("Unknown")),
             "language": (info["language"], F.lit("Unknown")), "pageCount": (info["pageCount"], F.lit(0).cast("long")),
             "categories": (info["categories"], texts), "averageRating": (info["averageRating"], F.lit(0.0)),
             "saleability": (sale["saleability"], F.lit("Unknown")), "isEbook": (sale["isEbook"], F.lit(False)),
             "description": (info["description"], F.lit("No description available"))}
    return volumes.select(F.col("id").alias("book_id"), *[F.coalesce(*c).alias(name) for name, c in shown.items()])


def rejected_reasons(volumes: DataFrame) -> DataFrame:
    """Rejected sightings per search key and reason; one with several reasons counts under each."""
    checked = with_reasons(flatten_volumes(volumes)).where(~F.col("accepted")).select("seq", "search_key", "reasons")
    return (checked.dropDuplicates(["seq"]).select("search_key", F.explode("reasons").alias("reason"))
                   .groupBy("search_key", "reason").agg(F.count(F.lit(1)).alias("rejected_count")))


def stale_titles(catalog: DataFrame, volumes: DataFrame) -> DataFrame:
    """Catalog books whose title differs from that of their latest accepted sighting."""
    accepted = with_reasons(flatten_volumes(volumes)).where("accepted")
    latest = accepted.groupBy("book_id").agg(F.max_by(F.struct("book_title"), "seq")["book_title"].alias("latest_title"),
                                             F.max("seq").alias("latest_seq"))
    return (catalog.select("book_id", F.col("book_title").alias("stored_title")).join(latest, "book_id")
                   .where(~F.col("stored_title").eqNullSafe(F.col("latest_title"))))


def report_by_search_key(checked: DataFrame) -> DataFrame:
    """Fetched, stored and rejected counts per search key of checked sightings."""
    narrow = checked.select("seq", "search_key", "accepted").dropDuplicates(["seq"])
    return (narrow.groupBy("search_key")
                  .agg(F.count(F.lit(1)).alias("fetched_count"),
                       F.count_if("accepted").alias("stored_count"),
                       F.count_if(~F.col("accepted")).alias("rejected_count")))


def ingest_report(volumes: DataFrame) -> DataFrame:
    """Per search key as given: sightings fetched, stored (accepted) and rejected."""
    return report_by_search_key(with_reasons(flatten_volumes(volumes)))


def title_changes(volumes: DataFrame) -> DataFrame:
    """Books whose accepted sightings carry two or more distinct titles (NULL counts)."""
    checked = (with_reasons(flatten_volumes(volumes)).where("accepted")
               .select("seq", "book_id", "book_title").dropDuplicates(["seq"]))
    return (checked.groupBy("book_id")
                   .agg(F.min_by("book_title", "seq").alias("first_title"),
                        F.max_by("book_title", "seq").alias("last_title"),
                        F.count(F.lit(1)).alias("sightings"),
                        (F.count_distinct("book_title")
                         + F.max(F.col("book_title").isNull().cast("int"))).alias("distinct_titles"))
                   .where(F.col("distinct_titles") >= 2))


def most_sighted_books(volumes: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most sighted ids, with the number of distinct search keys that found them."""
    return (volumes.where(F.col("id").isNotNull())
            .select("seq", "id", "search_key").dropDuplicates(["seq"])
            .groupBy(F.col("id").alias("book_id"))
            .agg(F.count(F.lit(1)).alias("sightings"), F.count_distinct("search_key").alias("search_keys"))
            .orderBy(F.col("sightings").desc(), F.col("book_id").asc())
            .limit(k))


def late_sightings(volumes: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Sightings that landed more than ``threshold_seconds`` behind earlier arrivals.

    ``lag`` is the latest ``fetched_at`` among rows with a smaller ``seq``
    minus the row's own. The running maximum over the whole table avoids a
    single-task window: each range of ``seq`` gets its own running maximum,
    and the maxima of all earlier ranges come from a table with one row per
    range. Replayed rows share their ``seq`` and never count as earlier than
    each other.
    """
    rows = volumes.select("seq", "id", "fetched_at", F.floor(F.col("seq") / SEQ_RANGE).alias("_range"))
    earlier_in_range = Window.partitionBy("_range").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_before", F.max("fetched_at").over(earlier_in_range))
    maxima = rows.groupBy("_range").agg(F.max("fetched_at").alias("_range_max"))
    earlier_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    prefix = maxima.select("_range", F.max("_range_max").over(earlier_ranges).alias("_earlier"))
    joined = rows.join(prefix, "_range")
    latest_before = F.greatest("_before", "_earlier")
    lag = F.unix_micros(latest_before) - F.unix_micros(F.col("fetched_at"))
    return (joined.withColumn("_lag", lag)
                  .where(F.col("_lag") > threshold_seconds * 1_000_000)
                  .select("seq", "id", "fetched_at",
                          F.floor(F.col("_lag") / 1_000_000).cast(T.LongType()).alias("lag_seconds"))
                  .dropDuplicates(["seq"]))


def catalog_changes(catalog: DataFrame, accepted: DataFrame) -> DataFrame:
    """Books that merging ``accepted`` sightings into ``catalog`` adds or changes."""
    return marked_changes(marked(catalog, False), marked(to_catalog_types(accepted), True))


def marked_changes(before: DataFrame, versions: DataFrame) -> DataFrame:
    """Books of ``before`` whose search key, title or last arrival differs once ``versions`` are folded in, and new ones.

    The values before ride along with their row through the same fold, so
    finding the changes costs no join: one shuffle on ``book_id``. Unchanged
    books (NULL equal to NULL) give no rows.
    """
    shown = F.struct("search_key", "book_title", "last_seq")
    rows = before.withColumn("_old", shown).unionByName(versions.withColumn("_old", F.lit(None)), allowMissingColumns=True)
    folded = rows.groupBy("book_id").agg(F.max_by(shown, F.struct("last_sighted", "last_seq")).alias("new"),
                                         F.max("_old").alias("old"))
    old, new = F.col("old"), F.col("new")
    return (folded.where(~old.eqNullSafe(new))
                  .select("book_id",
                          F.when(old.isNull(), F.lit("new")).otherwise(F.lit("updated")).alias("change_kind"),
                          old["book_title"].alias("old_title"), new["book_title"].alias("new_title"),
                          old["search_key"].alias("old_search_key"), new["search_key"].alias("new_search_key")))


HISTORY_VALUES = ["book_title", "amount_retailPrice", "currencyCode_retailPrice", "averageRating", "ratingsCount"]


def version_runs(volumes: DataFrame) -> DataFrame:
    """Runs of equal values among each book's accepted sightings, per range of arrival numbers.

    (book_id, range, run, value, first_seq, last_seq, sightings); ``run`` counts
    from 1 within the book and range, whose rows are as many as a range is wide.
    """
    typed = to_catalog_types(with_reasons(flatten_volumes(volumes)).where("accepted"))
    rows = (typed.select("book_id", F.col("first_seq").alias("seq"), F.struct(*HISTORY_VALUES).alias("value"))
                 .dropDuplicates(["seq"]).withColumn("range", F.floor(F.col("seq") / SEQ_RANGE)))
    in_range = Window.partitionBy("book_id", "range").orderBy("seq")
    starts = (~F.col("value").eqNullSafe(F.lag("value").over(in_range))).cast("long")
    return (rows.withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_range))
                .groupBy("book_id", "range", "run")
                .agg(F.any_value("value").alias("value"), F.min("seq").alias("first_seq"),
                     F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("sightings")))


def book_history(runs: DataFrame) -> DataFrame:
    """Numbered versions of each book from its ``version_runs``.

    A run that goes on in the next range is one version. Only one row per book
    and range is ordered as a whole, however often a book is sighted.
    """
    ranges = runs.groupBy("book_id", "range").agg(F.min_by("value", "run").alias("opens"),
                                                  F.max_by("value", "run").alias("closes"), F.max("run").alias("runs"))
    by_range = Window.partitionBy("book_id").orderBy("range")
    joined = F.col("opens").eqNullSafe(F.lag("closes").over(by_range)).cast("long")
    ranges = (ranges.withColumn("new", F.col("runs") - joined)
                    .withColumn("before", F.sum("new").over(by_range) - F.col("runs"))
                    .withColumn("versions", F.sum("new").over(Window.partitionBy("book_id"))))
    return (runs.join(ranges.select("book_id", "range", "before", "versions"), ["book_id", "range"])
                .groupBy("book_id", (F.col("before") + F.col("run")).alias("version"))
                .agg(F.any_value("value").alias("value"), F.min("first_seq").alias("first_seq"),
                     F.max("last_seq").alias("last_seq"), F.sum("sightings").alias("sightings"),
                     F.any_value("versions").alias("versions"))
                .select("book_id", "version", "value.*", "first_seq", "last_seq", "sightings",
                        (F.col("version") == F.col("versions")).alias("is_current")))


def surviving_ids(catalog: DataFrame, clusters: DataFrame) -> DataFrame:
    """(book_id, kept_id) for every book: the earliest record of its cluster, or itself."""
    rows = (catalog.select("book_id", "first_seq").join(clusters.select("book_id", "cluster_id"), "book_id", "left"))
    kept = (rows.where("cluster_id is not null").groupBy("cluster_id")
                .agg(F.min(F.struct("first_seq", "book_id"))["book_id"].alias("kept_id")))
    return rows.join(kept, "cluster_id", "left").select("book_id", F.coalesce("kept_id", "book_id").alias("kept_id"))


def merge_duplicates(catalog: DataFrame, ids: DataFrame) -> DataFrame:
    """One catalog row per surviving id; its search key and title come from the latest of its records."""
    earliest = F.struct("first_seq", "book_id")
    latest = F.struct(-F.col("last_seq"), F.col("book_id"))
    folded = catalog.join(ids, "book_id").groupBy("kept_id").agg(
        F.min_by(F.struct(*FIRST_WINS), earliest).alias("first"), F.min_by(F.struct(*LATEST_WINS), latest).alias("latest"),
        F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"))
    return folded.select(F.col("kept_id").alias("book_id"), "first.*", "latest.*", "first_seq", "last_seq").select(*CATALOG_COLUMNS)
