"""Structured Streaming forms of the catalog jobs.

Each job reads its input table as a file stream, keeps its progress in a checkpoint under
the output folder and writes every micro-batch into a fresh attempt folder, so a restart
after a stop neither loses nor doubles results: replayed batches rewrite the same rows,
and readers combine attempts with set or latest-value semantics.
"""
