"""Text matching and grouping rules of the catalog.

Titles, publishers, search keys, authors and categories are *searched* and
titles, publishers and search keys are *grouped* ignoring case and accents.
Folding is: lower-case, canonical decomposition (NFD), then drop every
combining mark (Unicode general category M). It runs JVM-side as one
``translate`` whose table is derived from the Unicode database at import time,
so it stays inside whole-stage codegen and needs no Python worker.

Hangul syllables decompose into several jamo under NFD; they are left
composed, which keeps equality of folded text exact.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Author and publisher placeholders, compared after lower-casing.
PLACEHOLDERS = ("null", "unknown")


def _candidate_code_points():
    """Code points that can be marks or have a canonical decomposition.

    Planes 0-2 hold every such character except the variation selectors
    supplement in plane 14; planes 3, 15 and 16 hold ideographs and private
    use only, and surrogates are not characters.
    """
    for cp in range(0x30000):
        if not 0xD800 <= cp <= 0xDFFF:
            yield cp
    yield from range(0xE0000, 0xE1000)


@lru_cache(maxsize=1)
def fold_table() -> tuple[str, str]:
    """(matching, replacement) strings for ``translate``.

    Characters whose folded form is a single other character map to it;
    combining marks come last in ``matching`` with no counterpart, so
    ``translate`` deletes them.
    """
    mapped_from, mapped_to, marks = [], [], []
    for cp in _candidate_code_points():
        ch = chr(cp)
        if unicodedata.category(ch).startswith("M"):
            marks.append(ch)
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        base = "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))
        if base != ch and len(base) == 1:
            mapped_from.append(ch)
            mapped_to.append(base)
    return "".join(mapped_from) + "".join(marks), "".join(mapped_to)


def fold(col: Column | str) -> Column:
    """Lower-case ``col`` and strip its accents (NULL stays NULL)."""
    matching, replacement = fold_table()
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.lower(c), matching, replacement)


@lru_cache(maxsize=1)
def _fold_map() -> dict[int, str | None]:
    matching, replacement = fold_table()
    table: dict[int, str | None] = {ord(c): None for c in matching[len(replacement):]}
    table.update({ord(a): b for a, b in zip(matching, replacement)})
    return table


def fold_text(text: str) -> str:
    """The same folding for a Python string (search terms, tests)."""
    return text.lower().translate(_fold_map())


def contains_folded(col: Column | str, term: str) -> Column:
    """``col`` contains ``term`` once both are folded; ``%`` and ``_`` are literal."""
    return F.contains(fold(col), F.lit(fold_text(term)))


def known(col: Column | str) -> Column:
    """Not NULL and not a placeholder such as ``Unknown`` or ``null`` (no trimming)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.lower(c).isin(*PLACEHOLDERS)
