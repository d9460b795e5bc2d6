"""Streaming jobs that incrementally update a stored result as files arrive in a source directory.

Each run processes all available files and then stops. A later run with the same `output_dir`
resumes where it left off, even after a crash, with exactly-once semantics.
"""
