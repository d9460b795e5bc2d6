"""CSV reader and writer with lossless round trips.

Spark's defaults trim whitespace, escape with backslashes and truncate timestamps to milliseconds.
This module uses RFC 4180 quoting and preserves values, except that empty fields are read as null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

LINE_BREAK = "\n"

# If unset, charToEscapeQuoteEscaping is NUL, so the reader would drop any NUL next to a quote.
_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
_WRITE_OPTIONS = {
    "lineSep": LINE_BREAK,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    # Cap the file size because multiline CSV files cannot be split across tasks.
    "maxRecordsPerFile": 1_000_000,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files, each with a header."""
    # Quote single-column output: an unquoted null would be a blank line, which readers skip.
    df.write.options(**_DIALECT, **_WRITE_OPTIONS).csv(
        path, quoteAll=len(df.columns) == 1
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_sep: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with headers, failing if a header or value does not match the schema.

    If `schema` is omitted, it is inferred at the cost of an extra pass. If `line_sep` is omitted,
    it is detected per file. A file that may contain multiline strings is read by a single task.
    Disable `multi_line` when every record is on one line so that large files can be split.
    """
    may_have_strings = schema is None or any(
        isinstance(field.dataType, StringType) for field in schema
    )
    return spark.read.options(**_DIALECT).csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        enforceSchema=False,
        multiLine=multi_line and may_have_strings,
        lineSep=line_sep,
        mode="FAILFAST",
    )
