"""Reduce per-task overhead in Python workers, for jobs that run thousands of short tasks."""

import gc
from collections.abc import Iterable

# Well above a task's own object count, but below that of importing NumPy, pandas and PyArrow.
_MAX_OBJECTS_SCANNED = 20_000
# Freeing a buffer of up to 32 MB raises glibc's mmap threshold, so smaller ones reuse heap memory.
_MAX_REUSED_BUFFER_BYTES = 30 << 20


def with_settled_heap(records: Iterable) -> Iterable:
    """Exclude the worker's loaded modules from garbage collection and return ``records`` unchanged.

    A worker runs a full garbage collection after every task, which can take longer than the task
    itself. Frozen objects are still freed by reference counting. This also makes the allocator
    retain the memory of large arrays, which avoids page faults for every block.
    """
    if len(gc.get_objects()) > _MAX_OBJECTS_SCANNED:
        gc.collect()
        gc.freeze()
        bytes(_MAX_REUSED_BUFFER_BYTES)
    return records
