"""Continuous versions of the jobs on Structured Streaming.

Sources are landing folders (new files are new input). Progress and state
live in checkpoints, so a stopped query resumes where it left off: file
sinks are exactly-once, and tables kept from ``foreachBatch`` are
merged by key, so a replayed batch changes nothing.
"""
