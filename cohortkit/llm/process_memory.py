"""The one large object that a Python worker process keeps between tasks.

Workers outlive their tasks and serve all operators of a session in turn. An encoder with
the words it has met is worth keeping for the next task of the same kind, but must not stay
beside the working memory of other operators: they call ``free_kept`` when a task starts.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_kept: dict[Hashable, Any] = {}


def kept(key: Hashable, build: Callable[[], Any]) -> Any:
    """The object kept under ``key``, built on first use; it takes the place of any other."""
    if key not in _kept:
        free_kept()
        _kept[key] = build()
    return _kept[key]


def free_kept() -> None:
    """Drop what is kept, and give the freed memory back to the system."""
    if _kept:
        _kept.clear()
        gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)
