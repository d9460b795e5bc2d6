"""Score document quality with a factorization machine.

The model uses hashed words, structure statistics and metadata, and learns pairwise interactions:
for example, many digits are normal in a short table but suggest low quality in long prose. Training
uses iterative parameter mixing (McDonald et al. 2010). Examples are hash-partitioned into shards,
each shard trains a copy of the model for an epoch, and the copies are averaged by tree aggregation.
Examples are never collected to the driver, and the model size is fixed. Scoring takes one pass and
no shuffle.

Edge cases:

- Null text is scored as empty text. Null metadata is a separate category.
- Long texts are scored in full. Counts are accumulated page by page to keep working arrays small.
- Every row is scored, even if its id is null or duplicated. Identical inputs get identical scores,
  and are deduplicated for training using the mean of their labels.
- Null labels and labels with a null or unknown id are ignored. With no labels, every score is 0.5.
- Other columns pass through regardless of name, except that `transform` overwrites `score`.
- Empty input produces empty output.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    xxhash64,
)

from plumbline.functions.columns import Names, as_name_list, column
from plumbline.llm.models.factorization import (
    Learner,
    Machine,
    SparseRows,
    probabilities,
)
from plumbline.llm.models.quality_features import N_FEATURES, quality_features
from plumbline.llm.support.arrays import as_binary, as_lists, as_matrix, mix
from plumbline.llm.support.tables import (
    broadcast_if_small,
    select_id_and_text,
    text_or_empty,
)
from plumbline.llm.support.tasks import (
    Columns,
    batch_to_columns,
    map_groups,
    map_texts,
    iter_text_chunks,
)
from plumbline.operators.stages import FittedStage
from plumbline.operators.summaries import summarize_table, estimate_task_count
from plumbline.session import configure_worker_pythonpath
from plumbline.sources.scratch import eager_checkpoint, staged

# Approximate number of examples per shard, and mini-batch steps per shard in each epoch.
SHARD_ROWS = 1024
STEPS = 32

_ENTRY_DTYPE = np.dtype([("feature", "<u2"), ("value", "<f4")])


@dataclass
class QualityModel(FittedStage):
    """A fitted classifier with Base64-encoded float32 `parameters` and `metadata` column names.

    `transform` adds a `score` column: the probability, from 0 to 1, that a row is labelled good.
    """

    parameters: str
    metadata: list[str]
    text_col: str = "text"

    @property
    def machine(self) -> Machine:
        """The factorization machine decoded from `parameters`."""
        values = np.frombuffer(base64.b64decode(self.parameters), "<f4")
        return Machine(values.reshape(-1, N_FEATURES))

    def score_column(self, spark: SparkSession) -> Column:
        """Return the quality score as a column expression."""
        configure_worker_pythonpath(spark)
        machine = self.machine

        @arrow_udf("double")
        def quality(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            chunks = iter_text_chunks(
                [pa.record_batch({"text": texts, "metadata": metadata})]
            )
            margins = [machine.margins(_extract_features(chunk)) for chunk in chunks]
            return pa.array(probabilities(np.concatenate([[], *margins])))

        return quality(
            text_or_empty(self.text_col), _hash_metadata(self.text_col, self.metadata)
        )

    def clean(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to documents that score at least `threshold`, preserving all columns."""
        return docs.where(self.score_column(docs.sparkSession) >= threshold)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("score", self.score_column(dataset.sparkSession))


@dataclass(frozen=True)
class QualityClassifier:
    """Trains a quality model on a hash-based sample of at most `max_training_rows` labelled ids.

    `metadata` lists categorical columns to use in addition to the text's size bucket, which is always
    included. `rank` is the number of latent factors per feature; 0 gives logistic regression.
    """

    metadata: Names = ()
    rank: int = 8
    epochs: int = 8
    rate: float = 0.1
    penalty: float = 0.01
    max_training_rows: int = 40_000
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    label_col: str = "quality"

    def fit(self, docs: DataFrame, labels: DataFrame) -> QualityModel:
        """Fit a model on the labelled documents. Any nonzero label means good quality."""
        shards = self._shards(docs, labels)
        learner = Learner.of(Machine.untrained(N_FEATURES, self.rank, self.seed))
        n_tasks = estimate_task_count(shards)
        for epoch in range(self.epochs):
            totals = summarize_table(
                shards, partial(self._train, learner, epoch), _add_pairs, n_tasks
            )
            if totals is None:
                return self._model(np.zeros((1, N_FEATURES)))
            n_examples, weighted_updates = totals
            learner = Learner(*(np.array(learner) + weighted_updates / n_examples))
        return self._model(learner.parameters)

    def _model(self, parameters: np.ndarray) -> QualityModel:
        encoded = base64.b64encode(parameters.astype("<f4").tobytes()).decode()
        return QualityModel(encoded, as_name_list(self.metadata), self.text_col)

    def _shards(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Build deduplicated training features, one row per shard, without shuffling any text."""
        metadata = _hash_metadata(self.text_col, as_name_list(self.metadata)).alias(
            "metadata"
        )
        texts = select_id_and_text(docs, self.id_col, self.text_col, metadata)
        is_good = (
            (column(self.label_col).cast("double") != 0).cast("double").alias("label")
        )
        valid_labels = labels.select(
            column(self.id_col).alias("doc_id"), is_good
        ).dropna()
        valid_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
        valid_labels = valid_labels.join(texts.select("doc_id").distinct(), "doc_id")
        hash_ordered = valid_labels.orderBy(xxhash64(lit(self.seed), "doc_id"))
        sampled_labels = staged(hash_ordered.limit(self.max_training_rows))

        example_hash = xxhash64(lit(self.seed), "text", "metadata")
        sample = texts.join(broadcast_if_small(sampled_labels), "doc_id").withColumn(
            "lot", example_hash
        )
        examples = map_texts(
            sample, _add_packed_features, "lot long, label double, entries binary"
        )
        deduplicated = examples.groupBy("lot").agg(
            avg("label").alias("label"), F.min("entries")
        )
        shard = pmod("lot", lit(sampled_labels.count() // SHARD_ROWS + 1))
        sharded = deduplicated.toDF("lot", "label", "entries").withColumn(
            "shard", shard
        )
        schema = "lots array<long>, labels array<double>, entries array<binary>"
        return eager_checkpoint(map_groups(sharded, ["shard"], _pack_shard, schema))

    def _train(
        self, learner: Learner, epoch: int, shards: pa.RecordBatch
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Train for one epoch on each shard, yielding its size and size-weighted learner update."""
        for example_hashes, labels, entries in zip(*shards.columns):
            order = np.argsort(mix(example_hashes.values.to_numpy() + epoch))
            batches = np.array_split(order, min(STEPS, len(order)))
            rows = _unpack_features(entries.values)
            labels = labels.values.to_numpy()
            updated = learner.after(rows, labels, batches, self.rate, self.penalty)
            yield len(order), len(order) * np.subtract(updated, learner)


def _hash_metadata(text_col: str, names: list[str]) -> Column:
    """Hash the text's size bucket (log2 of its byte length) and each metadata name-value pair."""
    size_bucket = floor(log2(octet_length(text_or_empty(text_col)) + lit(1.0)))
    column_hashes = [xxhash64(lit(name), column(name).cast("string")) for name in names]
    return array(xxhash64(size_bucket), *column_hashes)


def _extract_features(chunk: pa.RecordBatch) -> SparseRows:
    return quality_features(chunk["text"], as_matrix(chunk["metadata"]))


def _add_packed_features(chunk: pa.RecordBatch) -> Columns:
    rows = _extract_features(chunk)
    entries = np.rec.fromarrays([rows.features, rows.values], _ENTRY_DTYPE).view(
        np.uint8, np.ndarray
    )
    return batch_to_columns(chunk) | {
        "entries": as_binary(entries, rows.offsets * _ENTRY_DTYPE.itemsize)
    }


def _unpack_features(examples: pa.BinaryArray) -> SparseRows:
    packed = examples.to_pylist()
    entries = np.frombuffer(b"".join(packed), _ENTRY_DTYPE)
    offsets = np.cumsum([0, *map(len, packed)]) // _ENTRY_DTYPE.itemsize
    return SparseRows(offsets, entries["feature"], entries["value"])


def _pack_shard(shard: pa.RecordBatch) -> Columns:
    names = {"lots": "lot", "labels": "label", "entries": "entries"}
    return {
        target: as_lists(shard[source], np.array([0, len(shard)]))
        for target, source in names.items()
    }


def _add_pairs(first: tuple, second: tuple) -> tuple:
    return first[0] + second[0], first[1] + second[1]
