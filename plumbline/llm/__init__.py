"""Text corpus preparation for language model training: clean, deduplicate, mix and tokenize.

Operators read only their configured columns, so other columns never collide with internal names.
Ids are integers. Intermediate tables are written to `spark.checkpoint.dir`, and randomness is
derived from hashes of the data, so recomputation after an executor failure is deterministic.
"""
