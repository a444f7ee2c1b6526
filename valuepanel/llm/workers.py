"""Memory of the Python workers that run tasks one after another."""

from __future__ import annotations

import ctypes
import functools
import sys
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa


def give_back() -> None:
    """Return memory that is free in this process to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
        if trim:
            trim(0)


def returning_memory(run: Callable[[Iterator[Any]], Iterator[Any]]) -> Callable[[Iterator[Any]], Iterator[Any]]:
    """``run``, over the batches of a task, followed by :func:`give_back`.

    Spark keeps several workers beside each executor for later tasks.  Without
    this, each would hold on to the most that any of its tasks has needed.
    """

    @functools.wraps(run)
    def task(batches: Iterator[Any]) -> Iterator[Any]:
        try:
            yield from run(batches)
        finally:
            give_back()

    return task
