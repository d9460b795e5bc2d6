"""Test that streams match batch results regardless of micro-batching and recover from failures."""

import os

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import assert_true, coalesce, col
from plumbline.streaming import feeds, monitoring, revisions
from tests import made_up_tables
from tests.support import assert_same_rows

OLD_TIMESTAMP = 1_500_000_000

FEEDS = {
    revisions.stream_acquire_homes: "property_revisions",
    revisions.stream_score_revisions: "property_revisions",
    monitoring.stream_daily_errors: "valuations",
    monitoring.stream_running_fit: "tips",
}


def test_scoring_recovers_from_failure_in_later_micro_batch(
    spark, awkward, tmp_path, monkeypatch
):
    tables = made_up_tables.awkward()
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    feed = tables.pop("property_revisions")
    made_up_tables.write_all(tables, data_dir, parts=1)
    made_up_tables.write_part(feed[:70], data_dir, "property_revisions", 0)
    scored = revisions.stream_score_revisions(
        spark, str(data_dir), output_dir
    ).toArrow()
    made_up_tables.write_part(feed[70:], data_dir, "property_revisions", 1)
    expected = awkward.defined("stream_score_revisions")
    failing_id = max(
        {*expected["revision_id"].to_pylist()} - {*scored["revision_id"].to_pylist()}
    )

    def failing_append(df, store, name):
        assertion = assert_true(col("revision_id") != failing_id, "stopped on purpose")
        failing_df = df.withColumn("yhat", coalesce(assertion, "yhat"))
        return feeds.append_to_table(failing_df, store, name)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(revisions, "append_to_table", failing_append)
        revisions.stream_score_revisions(spark, str(data_dir), output_dir)

    assert_same_rows(
        revisions.stream_score_revisions(spark, str(data_dir), output_dir), expected
    )


def test_read_feed_raises_on_missing_schema_column(spark, awkward):
    with pytest.raises(ValueError, match=r"tips lacks the columns \['discount'\]"):
        feeds.read_feed(spark, awkward.folder, "tips", "tip double, discount double")


def test_hot_key_is_partially_deduplicated_before_shuffle(spark, tmp_path):
    ids = pa.table({"id": [*range(1000), *[7] * 50_000]})
    made_up_tables.write_part(ids, tmp_path, "ids", 0)
    deduped_df = feeds.deduplicate_stream(
        feeds.read_feed(spark, str(tmp_path), "ids", "id bigint"), "id"
    )

    writer = deduped_df.writeStream.format("noop").option(
        "checkpointLocation", str(tmp_path / "state")
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()

    (state,) = query.lastProgress.stateOperators
    assert state.numRowsUpdated == 1000
    assert state.customMetrics["numDroppedDuplicateRows"] < 10
