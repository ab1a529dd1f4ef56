"""Mixing sources to target weights that change over the course of a training run.

A curriculum gives each source a weight for each phase of the run. A source's
words are demanded in proportion to its weight among all weights; the sum of
that demand is its target. Documents answer the demand in a shuffled order that
never changes, repeating when a source is short: the place where a copy's first
word falls on the source's cumulative demand, inverted, is the copy's position
in the run. Sorting by position interleaves the sources as the weights ask.

Running sums are taken in two levels, over buckets of a source and within a
bucket. A source of n documents has about sqrt(n) buckets, so that neither
level gathers more than about sqrt(n) rows, even if one source holds them all.
Only the sums per source, a row each, reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from librarium.session import stage

#: Weights of sources in order of their names, repeating.
CYCLE = (1.0, 2.0, 3.0)


def count_words(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weights_by_name(sources: Sequence[str | None]) -> dict[str | None, list[float]]:
    """Constant weights 1, 2, 3, 1, ... for sources in code-point order, null last."""
    names = sorted(sources, key=lambda s: (s is None, s or ""))
    return {name: [CYCLE[i % len(CYCLE)]] for i, name in enumerate(names)}


def targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float],
            most_repeats: float) -> dict[str | None, float]:
    """Share the sum of all sizes by weight; what exceeds ``most_repeats`` times a source's size is shared anew."""
    left, rest, out = float(sum(sizes.values())), dict(weights), {name: 0.0 for name in sizes}
    while rest and (total := sum(rest.values())) > 0:
        full = [name for name, weight in rest.items() if left * weight / total > most_repeats * sizes[name]]
        if not full:
            return out | {name: left * weight / total for name, weight in rest.items()}
        for name in full:
            out[name] = most_repeats * float(sizes[name])
            del rest[name]
        left = sum(map(float, sizes.values())) - sum(out[name] for name in out if name not in rest)
    return out


def mix(documents: DataFrame, weights: Mapping[str | None, Sequence[float]] | None = None, most_repeats: int = 3,
        size: Column | None = None, id_column: str = "doc_id", source_column: str = "source") -> DataFrame:
    """One row per document with its part in the mix; ``document`` holds the input row whole.

    ``weights`` has, for each source, its weight in each of the equally long
    phases of the run; by default ``weights_by_name``. A source that it does
    not name has weight 0. ``size`` is what a document counts, by default the
    words of its ``text``. Further columns: ``size``, ``source_size``,
    ``target`` (words wanted of the source), ``taken`` (words the mix takes,
    repeats counted, at most ``most_repeats`` times ``size``) and ``positions``
    (the place in the run, from 0 to 1, of each copy's first word) and ``order``
    (a number that is the document's own and decides between equal places). The copy in
    which a target ends counts only up to there, so the taken words of a source
    add up to its target. Documents without words are taken never. Equal rows
    are all kept, and each counts.
    """
    rows = documents.select(F.struct("*").alias("document"), F.col(id_column).alias("id"),
                            F.col(source_column).alias("source"), (count_words(F.col("text")) if size is None else size).alias("size"))
    light = stage(rows.select("id", "source", "size"), "mix-sizes")
    totals = {r["source"]: r for r in light.groupBy("source").agg(F.sum("size").alias("size"),
                                                                   F.count(F.lit(1)).alias("n")).collect()}
    weights = weights if weights is not None else weights_by_name(list(totals))
    phases = max((len(w) for w in weights.values()), default=1)
    steps = {name: list(weights.get(name, [0.0] * phases)) for name in totals}
    if any(len(w) != phases or min(w) < 0 for w in steps.values()):
        raise ValueError("every source needs one weight of 0 or more for each phase")
    all_weights = [sum(w[i] for w in steps.values()) or 1.0 for i in range(phases)]
    demand = {name: [w[i] / all_weights[i] for i in range(phases)] for name, w in steps.items()}
    wanted = targets({name: r["size"] for name, r in totals.items()},
                     {name: sum(d) for name, d in demand.items()}, most_repeats)
    plan = documents.sparkSession.createDataFrame(
        [(name, r["size"], wanted[name], max(1, round(r["n"] ** 0.5)), _phases(demand[name]))
         for name, r in totals.items()],
        "source string, source_size long, target double, buckets int, "
        "phases array<struct<served: double, start: double, pace: double>>")

    def bucketed(df: DataFrame) -> DataFrame:
        order = F.xxhash64(F.col("id"), F.lit("mix"))
        return (df.join(F.broadcast(plan), df["source"].eqNullSafe(plan["source"])).drop(plan["source"])
                  .withColumns({"order": order, "bucket": F.pmod(order, F.col("buckets"))}))

    by_bucket = bucketed(light).groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_bucket.select(F.col("source").alias("s"), F.col("bucket").alias("b"),
                               F.coalesce(F.sum("bucket_size").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "bucket").orderBy("order", "id", "size")
    within = within.rowsBetween(Window.unboundedPreceding, -1)
    placed = bucketed(rows)
    placed = (placed.join(offsets, placed["source"].eqNullSafe(offsets["s"]) & (placed["bucket"] == offsets["b"]))
                    .withColumn("first", F.col("offset") + F.coalesce(F.sum("size").over(within), F.lit(0))))
    # Pass k over a source starts at word k * source_size of what it serves.
    copies = F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)),
                         lambda k: F.col("first") + k * F.col("source_size"))
    end = F.round("target").cast("long")
    copies = F.when(F.col("size") > 0, F.filter(copies, lambda at: at < end)).otherwise(F.array().cast("array<long>"))
    taken = F.aggregate(copies, F.lit(0).cast("long"), lambda n, at: n + F.least("size", end - at))
    return placed.select("document", "size", "source_size", "target", taken.alias("taken"),
                         F.transform(copies, _position).alias("positions"), "order")


def _phases(demand: Sequence[float]) -> list[tuple[float, float, float]]:
    """For each phase with demand: share of the demand served before it, its start, and progress per share."""
    total, served, out = sum(demand), 0.0, []
    for i, part in enumerate(demand):
        if part > 0:
            out.append((served / total, i / len(demand), total / part / len(demand)))
        served += part
    return out


def _position(first_word: Column) -> Column:
    """The progress of the run at which the source's cumulative demand reaches a word."""
    share = first_word / F.col("target")
    phase = F.element_at(F.filter("phases", lambda p: p["served"] <= share), -1)
    return phase["start"] + (share - phase["served"]) * phase["pace"]


def copies_of(mixed: DataFrame) -> DataFrame:
    """(document, order, position): a row for each copy that ``mix`` takes of a document.

    Copies are whole. The one in which a source's target ends is left out if
    less than half of it is wanted.
    """
    copies = F.slice("positions", 1, F.round(F.col("taken") / F.col("size")).cast("int"))
    return mixed.where(F.col("size") > 0).select("document", "order", F.explode(copies).alias("position"))


def mixed_documents(mixed: DataFrame) -> DataFrame:
    """The documents of ``mix`` in training order: a row for each copy, with the input's columns."""
    return copies_of(mixed).orderBy("position", "order").select("document.*")
