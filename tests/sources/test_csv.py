"""Tests for CSV reading and lossless write/read round trips."""

from datetime import date, datetime
from itertools import product

import numpy as np
import pytest

from plumbline.sources.csv_files import read_csv
from plumbline.sources.store import CSV, Store
from plumbline.sources.tables import create_small_table
from tests.support import settings

# Synthetic test data: characters that CSV writers and readers treat specially.
SPECIAL_CHARS = [
    "a",
    " ",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\t",
    "#",
    "\0",
    "\ufeff",
    "\u2028",
    "\U0001f355",
]


def round_trip(df, folder) -> list:
    return [
        tuple(row)
        for row in Store(df.sparkSession, folder).write("t", df, CSV).collect()
    ]


def test_round_trip_preserves_special_character_combinations(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(SPECIAL_CHARS, repeat=length)
    ]
    texts += ["NA", "null", "first", "x" * 200_000]
    rows = [(text, i, text) for i, text in enumerate(texts)]

    actual = round_trip(
        create_small_table(spark, rows, "first string, i int, last string"), tmp_path
    )

    assert sorted(actual) == sorted(rows)


def test_round_trip_preserves_numeric_and_timestamp_precision(spark, tmp_path):
    doubles = [
        5e-324,
        1.7976931348623157e308,
        0.1 + 0.2,
        *np.random.default_rng(0).random(50),
    ]
    timestamp = datetime(2018, 3, 11, 2, 30, 0, 123456)
    rows = [(float(x), 2**63 - 1, timestamp, date(1, 1, 1), True) for x in doubles]
    df = create_small_table(
        spark, rows, "x double, n bigint, at timestamp_ntz, day date, flag boolean"
    )

    assert sorted(round_trip(df, tmp_path)) == sorted(rows)


@pytest.mark.parametrize("schema", ["a string", "a double", "a string, b double"])
def test_round_trip_preserves_all_null_rows(spark, tmp_path, schema):
    rows = [(None,) * len(schema.split(","))] * 3

    assert round_trip(create_small_table(spark, rows, schema), tmp_path) == rows


def test_schema_is_inferred_by_default_and_enforced_when_provided(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(b"a,b\r\n1,2.5\r\n,x\r\n")

    assert read_csv(spark, str(tmp_path)).dtypes == [("a", "int"), ("b", "string")]
    for mismatched_schema in ("a int, b double", "b int, a string"):
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            read_csv(
                spark,
                str(tmp_path),
                create_small_table(spark, [], mismatched_schema).schema,
            ).collect()


def test_file_is_split_into_partitions_when_multi_line_is_disabled(spark, tmp_path):
    rows = [(i, f'say "{i}", twice') for i in range(5000)]
    lines = ["id,remark", *[f'{i},"say ""{i}"", twice"' for i, _ in rows]]
    (tmp_path / "large.csv").write_text("\r\n".join(lines))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
        unsplit_df, split_df = (
            read_csv(spark, str(tmp_path), multi_line=flag) for flag in (True, False)
        )

        assert (
            unsplit_df.rdd.getNumPartitions() == 1
            and split_df.rdd.getNumPartitions() > 5
        )
        assert sorted(split_df.collect()) == sorted(unsplit_df.collect()) == rows
