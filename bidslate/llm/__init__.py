"""Text corpus preparation for language model training: filtering, deduplication, mixing, tokenization and archiving.

Operators take and return DataFrames. `jobs` applies each one to a directory of tables.
"""
