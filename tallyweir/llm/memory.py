"""Release a task's working memory to the operating system.

Spark reuses Python workers, and Arrow and the C allocator each retain freed memory in a pool the other can't use.
Without an explicit release, a worker would hold the peak memory of its earlier tasks until the application exits.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa

_Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Release this process's freed memory to the OS. Trimming the C heap is only supported on glibc."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def with_memory_release(func: _Task) -> _Task:
    """Wrap a `mapInArrow` function to release memory after its last batch."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return wrapper
