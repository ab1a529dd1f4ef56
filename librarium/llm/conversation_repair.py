"""Cheapest repair of chat conversations by weighted CYK parsing.

A sound conversation is empty, or an optional system turn and then user and
assistant turns by pairs. A damaged one is repaired by edits: a turn is kept,
given another role or deleted, and turns without text are inserted. Blank and
repeated turns are always deleted.

The grammar is in Chomsky normal form. Its symbols say which edits lead from
one state of a sound conversation to another, so each rule joins two of them
over a state between. A cell holds, for each symbol, the cheapest edits of a
span of turns, closed under insertions at both ends. With this grammar every
split of a span gives the same cell, so spans are joined from the bottom up,
each twice as long as those before, and a long conversation costs no more per
turn than a short one.

Turns are sorted over all tasks. A conversation that ends inside a task is
repaired there. One that may go on in another task, or is very long, is handed
on in blocks: blocks are parsed apart and their cells joined, so neither its
turns nor their texts are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from librarium.session import stage

KEEP, REROLE, DELETE, INSERT = "KRDI"
#: What an edit costs; a turn that stops in mid-sentence costs TRUNCATED more unless it is deleted.
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED = 1
#: Turns and characters of text that a block holds at most, but for a single longer turn.
BLOCK_TURNS, BLOCK_CHARS = 4_096, 4_000_000

#: States of a sound conversation: nothing said yet, or the initial of the last role.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
STEPS = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
         (AFTER_USER, "a"): AFTER_ASSISTANT, (AFTER_ASSISTANT, "u"): AFTER_USER}
SOUND_ENDS = (START, AFTER_ASSISTANT)
#: Neighbouring initials that a sound conversation may hold.
SOUND_PAIRS = {"su", "ua", "au"}
BLANKS = " \t\n\v\f\r"

#: (state before, state after) -> (cost, edits)
Cell = dict[tuple[int, int], tuple[int, str]]


def join_cells(left: Cell, right: Cell) -> Cell:
    """The cheapest edits of two neighbouring spans; of equally cheap ones the first in ASCII order."""
    joined: Cell = {}
    for (start, middle), (cost, edits) in left.items():
        for (other, end), (more, further) in right.items():
            if middle == other:
                found = (cost + more, edits + further)
                joined[start, end] = min(found, joined.get((start, end), found))
    return joined


def _insertions() -> Cell:
    """Turns inserted between two others: none, one or two, as further ones only lead back."""
    none: Cell = {(state, state): (0, "") for state in range(4)}
    one = none | {(a, b): (COST[INSERT], INSERT) for (a, role), b in STEPS.items() if role != "s"}
    return join_cells(one, one)


INSERTIONS = _insertions()


@lru_cache
def turn_cell(code: str) -> Cell:
    """The cell of one turn, from its code (see ``code_of``)."""
    cell: Cell = {(state, state): (COST[DELETE], DELETE) for state in range(4)}
    if code != "x":
        extra = TRUNCATED if code.isupper() else 0
        for (state, role), after in STEPS.items():
            if role != "s":
                cell[state, after] = (COST[REROLE] + extra, REROLE)
        for (state, role), after in STEPS.items():
            if role == code.lower():
                cell[state, after] = (COST[KEEP] + extra, KEEP)
    return join_cells(join_cells(INSERTIONS, cell), INSERTIONS)


def span_cell(codes: str) -> Cell:
    """The cell of a span of turns."""
    return _short_span_cell(codes) if len(codes) <= 32 else _join_upwards(codes)


def _join_upwards(codes: str) -> Cell:
    cells = [turn_cell(code) for code in codes] or [INSERTIONS]
    while len(cells) > 1:
        cells = [reduce(join_cells, cells[i:i + 2]) for i in range(0, len(cells), 2)]
    return cells[0]


_short_span_cell = lru_cache(maxsize=50_000)(_join_upwards)


def code_of(role: str | None, text: str | None, repeated: bool) -> tuple[str, str | None]:
    """The code by which a turn is parsed, and its first fault.

    The code is ``x`` for turns to be deleted, else the initial of the role
    (``o`` for roles unknown to the grammar), in capitals if the text is truncated.
    """
    said = (text or "").rstrip(BLANKS)
    if not said:
        return "x", "blank"
    if repeated:
        return "x", "duplicate"
    initial = role[0] if role and role[0] in "sua" else "o"
    return (initial, None) if said[-1] in ".!?" else (initial.upper(), "truncated")


def describe(turns: list[dict], told_before: Iterable[tuple] = ()) -> dict:
    """What a block of ordered turns adds to its conversation: counts, the turns at its ends, and codes."""
    seen, codes, faults = set(told_before), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for turn in turns:
        said = (turn["role"], turn["text"])
        code, fault = code_of(*said, said in seen)
        seen.add(said)
        codes.append(code)
        if fault:
            faults[fault] += 1
    numbers = [turn["turn"] for turn in turns if turn["turn"] is not None]
    initials = [(turn["role"] or " ")[0] for turn in turns]
    return {**faults, "codes": "".join(codes), "numbers": len(set(numbers)),
            "first": min(numbers, default=None), "last": max(numbers, default=None),
            "illegal": sum(a + b not in SOUND_PAIRS for a, b in zip(initials, initials[1:], strict=False)),
            "opens": initials[0], "closes": initials[-1]}


def repair_blocks(blocks: list[dict]) -> tuple[dict, list[tuple[int, str]]]:
    """The report on a conversation from its described blocks, and for each block its first state and edits."""
    report = {name: sum(block[name] for block in blocks) for name in ("blank", "duplicate", "truncated", "illegal")}
    for before, after in zip(blocks, blocks[1:], strict=False):
        report["illegal"] += before["closes"] + after["opens"] not in SOUND_PAIRS
    numbered = [block for block in blocks if block["numbers"]]
    distinct = sum(block["numbers"] for block in numbered) - sum(
        a["last"] == b["first"] for a, b in zip(numbered, numbered[1:], strict=False))
    report["gaps"] = numbered[-1]["last"] - numbered[0]["first"] + 1 - distinct if numbered else 0
    reached: dict[int, tuple] = {START: (0, "", ())}
    for block in blocks:
        further: dict[int, tuple] = {}
        for (start, end), (cost, edits) in span_cell(block["codes"]).items():
            if start in reached:
                before, audit, path = reached[start]
                found = (before + cost, audit + edits, (path, start, edits))
                if end not in further or found[:2] < further[end][:2]:
                    further[end] = found
        reached = further
    report["cost"], report["audit"], path = min((reached[end] for end in SOUND_ENDS), key=lambda found: found[:2])
    steps = []
    while path:
        path, start, edits = path
        steps.append((start, edits))
    return report, steps[::-1]


def edited(turns: list[dict], state: int, edits: str) -> str:
    """The repaired turns of a block as lines of ``role:text``."""
    rest, lines = iter(turns), []
    for edit in edits:
        turn = {"role": None, "text": ""} if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        role = turn["role"] if edit == KEEP else "assistant" if state == AFTER_USER else "user"
        state = STEPS[state, role[0]]
        lines.append(f"{role}:{turn['text']}")
    return "\n".join(lines)


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_REPORT = ", ".join(f"{name} long" for name in COUNTS) + ", audit string"
_PLACE = "struct<task: int, number: int>"
_TURNS = "array<struct<turn: long, role: string, text: string>>"


def _in_arrow(rows: DataFrame, run, schema: str, at_once: int = 512) -> DataFrame:
    """``rows`` passed as dicts through ``run``, which yields dicts of ``schema``; ``at_once`` are turned to dicts together."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(i, at_once) for batch in batches for i in range(0, batch.num_rows, at_once))
        ready = []
        for row in run(row for part in parts for row in part.to_pylist()):
            ready.append(row)
            if len(ready) >= 4_096 or "turns" in row or "lines" in row:
                yield pa.RecordBatch.from_pylist(ready, arrow)
                ready = []
        if ready:
            yield pa.RecordBatch.from_pylist(ready, arrow)

    return rows.mapInArrow(apply, schema)


def repair(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id", turn_column: str = "turn",
           role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Faults and the cheapest repair of each conversation.

    Returns ``id``; ``gaps``, numbers missing between the first and the last
    turn; the counts of ``blank``, ``duplicate`` and ``truncated`` turns, each
    under its first fault; ``illegal``, neighbours that no sound conversation
    holds; ``cost`` and ``audit``, the cheapest edits; and ``repaired_sha256``,
    of the repaired turns as lines of ``role:text``.

    Turns are ordered by number, role and text, missing ones first, so
    repeated rows and numbers give the same result in any order of the table.
    A missing text is blank, and a missing role fits nowhere. Turns without a
    conversation id form one conversation. ``conversations`` lists, in the
    same id column, those to report also without turns: they have counts of 0,
    no edits and nothing repaired. Other columns are ignored.
    """
    kind = turns.schema[id_column].dataType.simpleString()
    rows = turns.select(F.col(id_column).alias("id"), F.col(turn_column).cast("long").alias("turn"),
                        F.col(role_column).alias("role"), F.col(text_column).alias("text")).sort("id", "turn", "role", "text")

    def repair_sorted(rows: Iterator[dict]) -> Iterator[dict]:
        task, number, own, size, whole = TaskContext.get().partitionId(), 0, [], 0, False

        def block() -> dict:
            return {"id": own[0]["id"], "place": {"task": task, "number": number},
                    "turns": [{name: turn[name] for name in ("turn", "role", "text")} for turn in own]}

        for row in rows:
            if own and row["id"] != own[0]["id"]:
                if whole:
                    report, [(state, edits)] = repair_blocks([describe(own)])
                    yield {"id": own[0]["id"], **report, "repaired_sha256": _digest(edited(own, state, edits))}
                else:
                    yield block()
                number, own, size, whole = number + 1, [], 0, True
            elif len(own) >= BLOCK_TURNS or size >= BLOCK_CHARS:
                yield block()
                number, own, size, whole = number + 1, [], 0, False
            own.append(row)
            size += len(row["text"] or "")
        if own:
            yield block()

    report = f"id {kind}, {_REPORT}, repaired_sha256 string"
    first = stage(_in_arrow(rows, repair_sorted, f"{report}, place {_PLACE}, turns {_TURNS}"),
                  "conversations")
    columns = ["id", *COUNTS, "audit", "repaired_sha256"]
    done = (first.where("place is null").select(*columns)
                 .unionByName(_repair_in_blocks(first.where("place is not null").select("id", "place", "turns"), kind, report)))
    if conversations is None:
        return done
    wanted = conversations.select(F.col(id_column).alias("wanted")).distinct()
    empty = {name: F.lit(0) for name in COUNTS} | {"audit": F.lit(""), "repaired_sha256": F.lit(_digest(""))}
    return (wanted.join(done, F.col("wanted").eqNullSafe(F.col("id")), "left")
                  .select(F.col("wanted").alias("id"), *[F.coalesce(name, default).alias(name) for name, default in empty.items()]))


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _repair_in_blocks(blocks: DataFrame, kind: str, report: str) -> DataFrame:
    """The repair of conversations of which each block of turns is a row."""
    # What a block says that an earlier one of its conversation said.
    said = blocks.select("id", "place", F.explode(F.array_distinct(F.transform("turns", lambda t: F.struct(
        t["role"].alias("role"), t["text"].alias("text"))))).alias("said"))
    earliest = F.min("place").over(Window.partitionBy("id", "said"))
    repeated = (said.withColumn("earliest", earliest).where("place > earliest")
                    .groupBy("place").agg(F.collect_list("said").alias("told_before")))

    def describe_blocks(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            told = [(t["role"], t["text"]) for t in row["told_before"] or ()]
            yield {"id": row["id"], "place": row["place"], **describe(row["turns"], told)}

    described = _in_arrow(blocks.join(repeated, "place", "left"), describe_blocks,
                          f"id {kind}, place {_PLACE}, blank long, duplicate long, truncated long, "
                          "codes string, numbers long, first long, last long, illegal long, opens string, closes string", 1)

    def repair_groups(group: pa.Table) -> pa.Table:
        rows = sorted(group.to_pylist(), key=lambda row: (row["place"]["task"], row["place"]["number"]))
        found, steps = repair_blocks(rows)
        return pa.Table.from_pylist([{"place": row["place"], "state": state, "edits": edits, **(found if i == 0 else {})}
                                     for i, (row, (state, edits)) in enumerate(zip(rows, steps, strict=True))], steps_schema)

    steps_kind = f"place {_PLACE}, state int, edits string, {_REPORT}"
    steps_schema = to_arrow_schema(StructType.fromDDL(steps_kind))
    steps = described.groupBy("id").applyInArrow(repair_groups, steps_kind)

    def edit_blocks(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            lines = edited(row.pop("turns"), row.pop("state"), row.pop("edits"))
            yield {**row, "lines": lines}

    lines = _in_arrow(blocks.join(steps, "place"), edit_blocks,
                      f"id {kind}, place {_PLACE}, {_REPORT}, lines string", 1)

    def digest_sorted(rows: Iterator[dict]) -> Iterator[dict]:
        """One report for each conversation, whose lines are digested as they pass."""
        found, digest, any_line = None, None, False
        for row in rows:
            if row["cost"] is not None:
                if found:
                    yield {**found, "repaired_sha256": digest.hexdigest()}
                found, digest, any_line = {name: row[name] for name in ("id", *COUNTS, "audit")}, sha256(), False
            if row["lines"]:
                digest.update((("\n" if any_line else "") + row["lines"]).encode())
                any_line = True
        if found:
            yield {**found, "repaired_sha256": digest.hexdigest()}

    return _in_arrow(lines.repartition("id").sortWithinPartitions("id", "place"), digest_sorted, report, 1)
