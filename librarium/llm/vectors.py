"""Near-duplicate embeddings by product quantisation.

Vectors are dealt to lists by their nearest coarse centroid. What is left of a
vector after its centroid is cut into subspaces, and each part is replaced by
the number of its nearest codeword. A query visits the lists that can hold its
neighbours, and there adds up table entries instead of multiplying vectors: the
products of its own parts with all codewords. The estimate is off by at most
the length of what the codes left out, which is kept with each vector, so no
candidate that could be similar enough is passed over; the exact cosine of the
candidates decides.

Equal vectors are compared once. Long lists are worked on in blocks, and a
block returns counts and a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from librarium.operators.components import connected_components
from librarium.session import stage

#: Vectors that centroids and codewords are fitted on at most. All vectors are indexed and compared.
SAMPLE_ROWS = 20_000
#: Vectors per list that are aimed at, and the most lists.
LIST_SIZE, MOST_LISTS = 2_000, 4_096
SUBSPACES, CODEWORDS = 8, 64
#: Rows of a list that are compared at once with as many others.
BLOCK_ROWS = 1_024
#: Standard deviations by which a neighbour's centroid may be less near to the query than the query's own.
CERTAINTY = 3.0


@dataclass
class Quantiser:
    """Coarse centroids of unit length, the codewords of each subspace, and the centroids as neighbours see them.

    Two rows of ``spread`` are as far apart as the centroids typically are
    along the directions in which vectors of one list differ.
    """

    centroids: np.ndarray
    codewords: np.ndarray
    spread: np.ndarray

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors cut into subspaces: (subspace, vector, dimension)."""
        return np.stack(np.array_split(_padded(vectors), SUBSPACES, axis=1))

    def encode(self, vectors: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the vectors' residuals, and the length of what they leave out."""
        rest = self.parts(vectors - self.centroids[lists])
        codes = np.stack([_nearest(part, words) for part, words in zip(rest, self.codewords, strict=True)], axis=1)
        lost = sum(((part - words[codes[:, m]]) ** 2).sum(1)
                   for m, (part, words) in enumerate(zip(rest, self.codewords, strict=True)))
        return codes.astype(np.uint8), np.sqrt(lost)

    def probes(self, vectors: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
        """(vector, list) for all lists that can hold vectors of the given cosine.

        A neighbour differs from the query by a turn in some direction, which
        changes how near it is to one centroid rather than another. How much it
        typically does was measured on the sample, since real vectors differ in
        a few directions far more than in others.
        """
        near = vectors @ self.centroids.T
        best = near.argmax(1)
        size = (self.spread ** 2).sum(1)
        typical = np.sqrt(np.maximum(0, size[:, None] + size - 2 * self.spread @ self.spread.T))
        turn = np.sqrt(1 - similarity ** 2) / similarity
        margin = CERTAINTY * turn * typical[best] + 1e-9
        return np.nonzero(near[np.arange(len(near)), best][:, None] - near <= margin)


def _padded(vectors: np.ndarray) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % SUBSPACES)))


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)


def _cluster(points: np.ndarray, k: int, unit: bool, rounds: int = 12) -> np.ndarray:
    """k-means from points picked at random; with ``unit``, centres keep length 1."""
    centres = points[np.random.default_rng(3).choice(len(points), min(k, len(points)), replace=False)].copy()
    for _ in range(rounds):
        own = _nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        n = np.bincount(own, minlength=len(centres))[:, None]
        moved = np.where(n > 0, sums / np.maximum(n, 1), centres)
        if unit:
            length = np.linalg.norm(moved, axis=1, keepdims=True)
            moved = np.where(length > 1e-9, moved / np.maximum(length, 1e-9), centres)
        centres = moved
    return centres


def fit(sample: np.ndarray, n_vectors: int) -> Quantiser:
    """Fit centroids and codewords on unit vectors, for an index of ``n_vectors``."""
    centroids = _cluster(sample, int(np.clip(n_vectors // LIST_SIZE, 1, MOST_LISTS)), unit=True)
    differences = sample - centroids[(sample @ centroids.T).argmax(1)]
    rest = _padded(differences)
    codewords = np.stack([_cluster(part, CODEWORDS, unit=False) if len(part) >= CODEWORDS else
                          np.resize(part, (CODEWORDS, part.shape[1])) for part in np.array_split(rest, SUBSPACES, axis=1)])
    # Directions count alike, however long the differences are; a little of every direction is added.
    length = np.linalg.norm(differences, axis=1, keepdims=True)
    directions = differences[length[:, 0] > 1e-9] / length[length[:, 0] > 1e-9]
    shares = (directions.T @ directions + np.eye(sample.shape[1])) / (len(directions) + 1)
    variances, axes = np.linalg.eigh(shares)
    return Quantiser(centroids, codewords, centroids @ (axes * np.sqrt(np.maximum(0, variances))))


def _units(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_list()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare(group: pd.DataFrame, quantiser: Quantiser, similarity: float) -> pd.DataFrame:
    """Links between the visitors and the residents of one block: counts per visitor, and a spanning forest."""
    here, there = group[group["resident"]], group[~group["resident"]]
    if here.empty or there.empty:
        return pd.DataFrame({"a": [], "b": [], "n": []})
    queries, rows = _units(there["vector"]), _units(here["vector"])
    centre = int(here["list"].iloc[0])
    codes, lost = quantiser.encode(rows, np.full(len(rows), centre))
    # One row per resident, so that looking up a code copies a whole row of its table.
    estimate = np.repeat((quantiser.centroids[centre] @ queries.T).astype(np.float32)[None], len(rows), axis=0)
    for m, part in enumerate(quantiser.parts(queries)):
        estimate += (quantiser.codewords[m] @ part.T).astype(np.float32)[codes[:, m]]
    likely = (estimate >= (similarity - lost - 1e-5)[:, None]).T
    some, ones = np.flatnonzero(likely.any(1)), np.flatnonzero(likely.any(0))
    exact = queries[some] @ rows[ones].T
    a, b = there["id"].to_numpy()[some], here["id"].to_numpy()[ones]
    linked = (exact >= similarity) & likely[np.ix_(some, ones)] & (a[:, None] != b)
    counts = linked @ here["copies"].to_numpy()[ones]
    # Visitors of other lists are not visited in turn: their links count for the residents as well.
    foreign = (there["home"] != there["list"]).to_numpy()[some]
    returned = (there["copies"].to_numpy()[some] * foreign) @ linked
    # Residents that a visitor links take the smallest of their labels; each then needs one edge only.
    label = np.arange(len(ones))
    for row in linked[linked.any(1)]:
        labels = np.unique(label[row])
        if len(labels) > 1:
            label[np.isin(label, labels)] = labels[0]
    visiting, resident = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
    return pd.DataFrame({"a": np.concatenate((a[visiting], b[resident])),
                         "b": np.concatenate((b[label[linked[visiting].argmax(1)]], b[label[resident]])),
                         "n": np.concatenate((counts[visiting], returned[resident]))})


def similar_vectors(vectors: DataFrame, similarity: float = 0.95, sample_rows: int = SAMPLE_ROWS,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, n_links, component) for every row.

    Two vectors are linked when their cosine, in double precision, is
    ``similarity`` or more. ``n_links`` counts the other vectors that one is
    linked with, ``component`` is the smallest id that it reaches over links,
    its own included. Vectors that are null, zero, or hold null or non-finite
    numbers link with nothing; others link with those of their own length.
    Equal vectors count one by one. Other columns are ignored.
    """
    number = F.col("vector")
    sound = (number.isNotNull() & F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(number, lambda x: x != 0))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = stage(rows.withColumn("vector", F.when(sound, number)), "vectors")
    lengths = rows.where(number.isNotNull()).select(F.size("vector").alias("length")).distinct().orderBy("length").collect()
    found = [_named(rows.where(F.size("vector") == r["length"]), similarity, sample_rows) for r in lengths]
    found = [named for named in found if named is not None]
    if not found:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return (rows.join(reduce(DataFrame.unionByName, found), "vector", "left")
                .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        F.coalesce("component", "id").alias("component")))


def _named(rows: DataFrame, similarity: float, sample_rows: int) -> DataFrame | None:
    """(vector, n_links, component) for the distinct vectors among ``rows``, all of one length; None if no row has an id."""
    once = stage(rows.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
                     .where("id is not null"), "vectors")
    sample = once.select("vector").orderBy(F.xxhash64("id")).limit(sample_rows).toPandas()
    if sample.empty:
        return None
    quantiser = fit(_units(sample["vector"]), once.count())

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = _units(batch["vector"])
            visitor, lists = quantiser.probes(units, similarity)
            homes = (units @ quantiser.centroids.T).argmax(1)
            yield batch.assign(list=homes, home=homes, resident=True)
            # Of two lists one visits the other, in turns, so that each pair meets once and no list gets all visits.
            home = homes[visitor]
            goes = (home == lists) | ((home < lists) == ((home + lists) % 2 == 1))
            yield batch.iloc[visitor[goes]].assign(list=lists[goes], home=home[goes], resident=False)

    kind = rows.schema["id"].dataType.simpleString()
    dealt = stage(once.select("id", "copies", "vector").mapInPandas(
        deal, f"id {kind}, copies long, vector array<double>, list int, home int, resident boolean"), "vector-lists")
    # Each list is a grid: its residents in rows of blocks, its visitors in columns, every row to every column.
    blocks = dealt.groupBy("list").agg(*[F.ceil(F.sum((F.col("resident") == side).cast("long")) / BLOCK_ROWS).alias(name)
                                         for side, name in ((True, "down"), (False, "across"))])
    place = [F.pmod(F.xxhash64("id"), F.greatest(F.col(n), F.lit(1))) for n in ("down", "across")]
    every = [F.sequence(F.lit(0).cast("long"), F.greatest(F.col(n), F.lit(1)) - 1) for n in ("down", "across")]
    grid = (dealt.join(F.broadcast(blocks), "list")
                 .withColumn("row", F.explode(F.when(F.col("resident"), F.array(place[0])).otherwise(every[0])))
                 .withColumn("column", F.explode(F.when(F.col("resident"), every[1]).otherwise(F.array(place[1])))))
    found = stage(grid.groupBy("list", "row", "column").applyInPandas(
        lambda group: _compare(group, quantiser, similarity), f"a {kind}, b {kind}, n long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("least")).agg(F.sum("n").alias("n"))
    groups = connected_components(found, "a", "b").toDF("least", "component")
    return (once.select("vector", F.col("id").alias("least"), "copies").join(counts, "least", "left")
                .join(groups, "least", "left")
                .select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "least").alias("component")))
