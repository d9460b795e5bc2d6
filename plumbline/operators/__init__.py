"""Generic DataFrame operators with no hard-coded input table or column names.

All operators treat NaN and infinite values as missing, the same as null.
"""
