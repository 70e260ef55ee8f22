"""Large objects that a Python worker keeps from one batch to the next."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark import TaskContext

_held: dict[Callable, tuple[tuple, object, int | None]] = {}


def held(build: Callable, *args):
    """``build(*args)``, built once and kept while tasks go on using it.

    Spark's Python workers outlive their tasks, and so would the vocabularies and
    caches of every earlier stage. Before another object is built, those that the
    running task hasn't used are let go.
    """
    context = TaskContext.get()
    task = context.taskAttemptId() if context else None
    known = _held.get(build)
    if known is None or known[0] != args:
        for other in [b for b, (*_, last) in _held.items() if b is build or last != task]:
            del _held[other]
        known = args, build(*args), task
    _held[build] = known[0], known[1], task
    return known[1]


def release() -> None:
    """Let go of all that is held, and give free memory back to the system.

    For a task that much other work follows: its idle worker then takes little room.
    """
    _held.clear()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
