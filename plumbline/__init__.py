"""Regression analytics on Spark: acquire, clean, split, scale, explore, select, fit and evaluate.

Fits run as aggregations and transforms as column expressions. The amount of data a fit collects to
the driver depends on the number of columns, never on the number of rows.
"""
