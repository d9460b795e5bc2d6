"""Shared utilities for corpus operators: executor-side array helpers and Spark transformations."""
