"""Structured Streaming jobs that update tables as files arrive in a landing directory.

Each job's result depends only on the set of input rows. It is unaffected by arrival order, batch
boundaries, duplicate deliveries and restarts.
"""
