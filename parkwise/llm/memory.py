"""Give memory that a task no longer needs back to the system."""

from __future__ import annotations

import ctypes
import gc

import pyarrow as pa


def give_back() -> None:
    """Call at the end of a task: Python workers live on and wait for the next one.

    Freed memory stays with the process otherwise, and a worker that waits keeps as
    much as its largest task ever held.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)
