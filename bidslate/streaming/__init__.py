"""Structured Streaming jobs that keep tables up to date as log files arrive.

Each call processes the files added since the previous call and then returns, so it can run on a schedule.
Given the same warehouse it resumes from its checkpoint, and the final tables do not depend on batch boundaries.

`log_streams` and `table_streams` accept out-of-order and arbitrarily late rows, and update their tables to match.
`closing_streams` instead emit each result once, and keep open windows in Spark's state store.
"""
