"""One model at a time in each Python worker.

Spark keeps its workers from task to task and from job to job.  A model stays
with the worker that built it until another is wanted there, whichever
operator asks for it; so several operators in a row need no more memory than
the greatest of them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

import pyarrow as pa

_kept: dict[tuple, object] = {}


def one_at_a_time[**P, T](build: Callable[P, T]) -> Callable[P, T]:
    """``build``, which keeps its last result unless another such function was called since."""
    @wraps(build)
    def get(*args):
        key = (build.__module__, build.__qualname__, args)
        if key not in _kept:
            _kept.clear()
            pa.default_memory_pool().release_unused()
            _kept[key] = build(*args)
        return _kept[key]
    return get
