"""Strict parsing of numeric CSV text from a DataFrame with one row per line.

Spark's CSV parser accepts `Infinity`, `0x1p3` and `5d` as numbers and partially parses malformed
lines. Untrusted extracts need stricter validation, so each line is accepted or rejected in full.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    bool_or,
    col,
    count,
    count_if,
    lit,
    octet_length,
    replace,
    split,
    when,
)
from pyspark.sql.types import DoubleType, StructType

from plumbline.functions.columns import column, finite

EMPTY, HEADER, GOOD, BAD = KINDS = ("empty", "header", "good", "bad")

# Tokens parsed as null, in addition to the empty field.
NULL_TOKENS = ("NA", "NaN", "NULL")

# Possessive quantifiers prevent backtracking on long runs of digits or spaces.
_NUMBER = r"-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_VALUE = f"(?:{'|'.join([_NUMBER, *NULL_TOKENS])})?"
_FIELD = f' *+(?:"{_VALUE}"|{_VALUE}) *+'


def _numbers(line: Column) -> Column:
    stripped = replace(replace(line, lit(" ")), lit('"'))
    return split(stripped, ",").try_cast("array<double>")


def classify_line(text_col: str, schema: StructType) -> Column:
    """Classify a line as one of `KINDS`.

    A valid line has one field per column. After trimming spaces and then one pair of quotes, each
    field must be a missing value or a finite number in plain ASCII notation.
    """
    if not all(isinstance(field.dataType, DoubleType) for field in schema):
        raise ValueError(f"expected only double columns, got {schema.simpleString()}")
    line = column(text_col)
    well_formed = line.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{len(schema) - 1}}}\z")
    may_overflow = line.contains("e") | line.contains("E") | (octet_length(line) > 300)
    overflows = may_overflow & arrays_overlap(
        _numbers(line), lit([-math.inf, math.inf])
    )
    return (
        when(line.isNull() | (line == ""), EMPTY)
        .when(line == ",".join(schema.names), HEADER)
        .when(~well_formed | overflows, BAD)
        .otherwise(GOOD)
    )


def parse_lines(
    lines: DataFrame, text_col: str, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Return the valid lines as typed rows and the invalid lines unchanged."""
    kind = classify_line(text_col, schema)
    valid_df = lines.where(kind == GOOD).select(
        _numbers(column(text_col)).alias("fields")
    )
    fields = [
        finite(col("fields")[i]).alias(name) for i, name in enumerate(schema.names)
    ]
    return valid_df.select(fields), lines.where(kind == BAD)


def validate_files(
    lines: DataFrame,
    file_col: str,
    line_number_col: str,
    text_col: str,
    schema: StructType,
) -> DataFrame:
    """Count lines by file and kind. A valid file has one header, on line 1, and no bad lines."""
    classified_df = lines.select(
        column(file_col),
        column(line_number_col).alias("position"),
        classify_line(text_col, schema).alias("kind"),
    )
    counts = classified_df.groupBy(column(file_col)).agg(
        count("*").alias("n_lines"),
        *[count_if(col("kind") == kind).alias(f"n_{kind}") for kind in KINDS],
        bool_or((col("kind") == HEADER) & (col("position") == 1)).alias("starts_right"),
    )
    is_valid = (col("n_bad") == 0) & (col("n_header") == 1) & col("starts_right")
    return counts.withColumn("is_valid", is_valid).drop("starts_right")
