"""Book-catalog analytics on Spark.

Landed search-API responses and nested book sightings are turned into a
typed, deduplicated catalog; the catalog is searched and analysed with
plain DataFrame functions that compose with ``DataFrame.transform``.

Subpackages:

* ``functions``  Column helpers: text folding, placeholders, calendar years.
* ``sources``    Table schemas, table readers, catalog snapshots, the legacy
                 flat layout and landed API pages.
* ``operators``  DataFrame -> DataFrame building blocks: ingest, paging,
                 search, analyses, graph components, sketches, similarity,
                 classification.
* ``plans``      Jobs over a folder of tables: read, run operators, write.
* ``streaming``  Incremental ingest with Structured Streaming.
"""

__version__ = "0.1.0"
