"""Structured Streaming jobs: the same operators, applied as data arrives.

Every stream keeps its progress in a checkpoint folder and writes its state
as run-numbered table versions (the micro-batch id is the run number), so a
retried micro-batch rewrites exactly its own output and a restart resumes
after the last committed batch.
"""
