"""Structured Streaming jobs.

Streams read the raw tables as file sources and run with checkpoints, so a
stopped query resumes where it left off. Stateless transforms use Spark's
exactly-once file sink. Running results (changelogs, window counts, rankings)
are computed per micro-batch with the batch operators, carrying a small
per-key state table from one micro-batch to the next; every micro-batch's
output and state are written under its batch id, so a replayed micro-batch
overwrites rather than duplicates.
"""
