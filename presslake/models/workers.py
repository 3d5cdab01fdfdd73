"""Memory tuning for Python workers that run many short tasks."""

import gc

import numpy as np

# A GC-tracked object count above this at the start of a task indicates newly imported modules.
MAX_UNFROZEN_OBJECTS = 10_000
# Just below the cap on glibc's dynamic mmap threshold, which also controls how much freed memory is retained.
ALLOCATOR_WARMUP_BYTES = 31 * 1024**2


def tune_worker_memory() -> None:
    """Exclude imported modules from the garbage collection after each task and warm up the allocator."""
    if len(gc.get_objects()) > MAX_UNFROZEN_OBJECTS:
        gc.freeze()
    warm_up_allocator()


def warm_up_allocator() -> None:
    """Allocate and free a large, untouched block so that smaller arrays reuse freed memory and avoid page faults."""
    np.empty(ALLOCATOR_WARMUP_BYTES, np.uint8)
