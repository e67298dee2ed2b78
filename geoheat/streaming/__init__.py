"""Structured Streaming jobs that keep the layers, grids, counters, top-K
and stored cells current while input files keep arriving.

Each job keeps its progress in a checkpoint folder, so a restart after a
stop resumes where it left off, and publishes its result as tables after
every micro-batch in a way that is safe to repeat for the same batch.
"""
