"""Helpers for operators that read whole texts in Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

#: Texts that a task turns into Python strings together.
TEXTS_AT_ONCE = 500


def give_back_memory() -> None:
    """Returns freed memory to the machine. Spark keeps idle Python workers, which would else hold on to it."""
    import ctypes
    import gc

    import pyarrow as pa

    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def in_slices(function: Callable[[Iterator], Iterator], rows: int = TEXTS_AT_ONCE) -> Callable[[Iterator], Iterator]:
    """``function`` of Arrow batches, given at most ``rows`` rows at a time, that leaves no memory to an idle worker."""
    def run(batches):
        yield from function(batch.slice(i, rows) for batch in batches for i in range(0, batch.num_rows, rows))
        give_back_memory()

    return run


def unused(name: str, columns: list[str]) -> str:
    """``name``, with as many underscores before it as tell it apart from ``columns``."""
    while name.lower() in map(str.lower, columns):
        name = f"_{name}"
    return name
