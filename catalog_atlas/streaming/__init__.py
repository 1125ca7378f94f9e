"""Incremental versions of the state, ingest, catalog and lookup jobs.

Each job reads an input table as a file stream, keeps its progress in a checkpoint
folder and writes every micro-batch under a path named after the batch id, so a
micro-batch replayed after a failure rewrites the same files instead of adding
new ones. Stopping and restarting with the same checkpoint and output folders
resumes where the last committed micro-batch ended.
"""
