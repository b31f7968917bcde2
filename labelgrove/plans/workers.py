"""Reduce garbage collection overhead in Python workers that are reused across many short jobs."""

import gc

# Importing NumPy, pandas and Arrow leaves several times this many objects; a task leaves only a few hundred.
_GC_FREEZE_THRESHOLD = 10_000


def gc_freeze_imports() -> None:
    """Exclude this worker's loaded modules from garbage collection. Call this at the start of a task.

    A reused worker runs a full collection after every task, and traversing those modules takes longer than a short
    task itself. Existing garbage is collected before freezing, and objects from later tasks are collected as usual.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()
