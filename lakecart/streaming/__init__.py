"""Structured Streaming jobs over event files as they land.

Each job reads a folder of landed event files with the declared raw schema
and keeps its progress in a checkpoint folder, so a stopped job resumes with
the next unprocessed file. Micro-batch writers are idempotent: a batch that
is repeated after a failure leaves the same tables as a single run.
"""
