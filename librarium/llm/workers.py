"""Memory of Python workers, which Spark keeps for later tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pandas as pd
import pyarrow as pa

Batch = pd.DataFrame | pa.RecordBatch
Step = Callable[[Iterator[Batch]], Iterator[Batch]]


def release_memory() -> None:
    """Return freed memory to the system; allocators keep it otherwise, where they can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing(step: Step) -> Step:
    """A function for ``mapInPandas`` or ``mapInArrow`` that leaves its worker small after each task.

    Workers of several stages live side by side, so what each of them keeps adds up to the executor's memory.
    """
    @wraps(step)
    def run(batches: Iterator[Batch]) -> Iterator[Batch]:
        yield from step(batches)
        release_memory()

    return run
