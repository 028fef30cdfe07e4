"""What a Python worker keeps from one task to the next, and what it gives back."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Hashable, Iterator
from types import ModuleType
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")


def kept(name: Hashable, make: Callable[[], T]) -> T:
    """The object that ``make`` returned when this process first asked for ``name``.

    Functions reach a task with their own copy of this package's modules, so a variable of a
    module lives no longer than the task. A module of its own outlives it.
    """
    objects = sys.modules.setdefault("emporia_kept", ModuleType("emporia_kept")).__dict__.setdefault("objects", {})
    if name not in objects:
        objects[name] = make()
    return objects[name]


def _give_back() -> None:
    """Return the memory that neither Arrow nor NumPy and Python use any more to the system."""
    pa.default_memory_pool().release_unused()
    # Only the GNU C library keeps freed memory between blocks in use, and has this function.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def giving_back(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run``, a function for ``mapInArrow``, returning unused memory to the system after every batch and task.

    Workers outlive their tasks, and keep what they once had. Workers that wait for their
    next task would otherwise take memory from those at work.
    """

    def one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            _give_back()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(one_by_one(batches))
        _give_back()

    return task
