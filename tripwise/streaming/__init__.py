"""Streaming jobs.

Each job processes the files added to its input table since its last run, updates its tables in
``output`` and returns their contents. Rerun it with the same ``output`` to resume from its checkpoint,
including after a crash. No job sets a watermark, because late messages must never be dropped.
"""
