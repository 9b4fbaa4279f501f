"""One cache at a time in a worker process.

Spark reuses its Python workers, so what an earlier operator remembered would
stay in memory beside the cache of the running one.
"""

from __future__ import annotations

import gc
from collections.abc import Callable

import pyarrow as pa

_KEPT: dict[tuple, object] = {}


def cached(key: tuple, make: Callable[[], object]):
    """The object made for ``key`` in this process; making it frees those of all other keys."""
    if key not in _KEPT:
        release()
        _KEPT[key] = make()
    return _KEPT[key]


def release() -> None:
    """Free what this process remembers, before work that needs the memory itself.

    Objects that refer to themselves, as encoders do, would otherwise wait for a
    collection that may never come, and Arrow would hold on to the pages of old batches.
    """
    if _KEPT:
        _KEPT.clear()
        gc.collect()
    pa.default_memory_pool().release_unused()
