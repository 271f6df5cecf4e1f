"""Structured Streaming versions of the incremental jobs.

Every stream reads landed files, keeps its progress in a checkpoint folder and writes
idempotently, so a stop and restart from the checkpoint neither loses nor repeats
rows. Runs use ``trigger(availableNow=True)``: each run processes everything landed
so far, in as many micro-batches as the source limits allow, and stops.
"""
