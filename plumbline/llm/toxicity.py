"""Score documents for toxicity with gradient-boosted trees and isotonic calibration.

The trees use dense features derived only from the text: densities of learned lexicon terms, their
proximity to second-person pronouns, and rates of capitalization, punctuation and obfuscation.
Training uses cross-fitting: each text's features come from an out-of-fold lexicon, and its
calibration margin from out-of-fold trees. Scoring takes one pass over the corpus with no shuffle.

Edge cases:

- Null text is treated as empty and scored normally. Texts are never truncated.
- Every row is scored, even with a null or duplicate id. Training texts are deduplicated.
- Labels that are null, or have a null or unknown id, are ignored. Conflicts resolve to toxic.
- With only one label class, every score equals that label. With no labels, every score is 0.
- `clean` preserves all other columns, regardless of name.
- Empty input produces an empty result.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from plumbline.functions.columns import column
from plumbline.llm.models.abuse_features import FEATURES, abuse_features
from plumbline.llm.models.boosting import BoostedTrees, Isotonic
from plumbline.llm.models.lexicon import Lexicon, learn_lexicons
from plumbline.llm.support.tables import (
    broadcast_if_small,
    select_id_and_text,
    text_or_empty,
)
from plumbline.llm.support.tasks import (
    Columns,
    batch_to_columns,
    map_partitions,
    map_texts,
    iter_text_chunks,
)
from plumbline.session import configure_worker_pythonpath
from plumbline.sources import files
from plumbline.sources.scratch import staged

FOLDS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier with a bounded-size lexicon and 60 small trees."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Isotonic

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated probability that each text is toxic."""
        return self.calibration(self.trees.margins(abuse_features(texts, self.lexicon)))

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return one row per document with doc_id and a `score` between 0 and 1."""

        def score_chunk(chunk: pa.RecordBatch) -> Columns:
            return {
                "doc_id": chunk["doc_id"],
                "score": self.probabilities(chunk["text"]),
            }

        return map_texts(
            select_id_and_text(docs, id_col, text_col),
            score_chunk,
            "doc_id long, score double",
        )

    def score_column(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return the score as a column expression that can be selected alongside other columns."""
        configure_worker_pythonpath(spark)

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            chunks = iter_text_chunks([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate(
                    [[], *(self.probabilities(chunk[0]) for chunk in chunks)]
                )
            )

        return toxicity(text_or_empty(text_col))

    def clean(
        self, docs: DataFrame, threshold: float, text_col: str = "text"
    ) -> DataFrame:
        """Return the documents that score below `threshold`, preserving all columns."""
        return docs.where(self.score_column(docs.sparkSession, text_col) < threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""

        def encode_array(array: np.ndarray) -> dict:
            return {"object": array.tolist(), "dtype": array.dtype.name}

        files.write_text(spark, path, json.dumps(asdict(self), default=encode_array))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a saved model from a JSON file."""

        def decode_array(entry: dict) -> dict | np.ndarray:
            return np.array(**entry) if "dtype" in entry else entry

        model_data = json.loads(files.read_text(spark, path), object_hook=decode_array)
        return cls(*(field.type(**model_data[field.name]) for field in fields(cls)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 40_000,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_terms: int = 500_000,
) -> ToxicityModel:
    """Fit a model on a hash-based sample of at most `max_training_rows` labelled documents.

    The lexicon keeps every term predictive of the label. Exceeding `max_terms` raises an error.
    """
    label = (column(label_col).cast("int") != 0).cast("int").alias("label")
    labels = labels.select(column(id_col).alias("doc_id"), label).dropna()
    sample_df = _sample_training_data(
        select_id_and_text(docs, id_col, text_col), labels, max_training_rows, seed
    )
    *out_of_fold_lexicons, lexicon = learn_lexicons(sample_df, FOLDS, max_terms)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            for fold, oof_lexicon in enumerate(out_of_fold_lexicons):
                rows = chunk.filter(chunk["fold"].to_numpy() == fold)
                yield batch_to_columns(rows) | dict(
                    zip(FEATURES, abuse_features(rows["text"], oof_lexicon).T)
                )

    schema = ", ".join(
        ["lot long, label int, fold int", *[f"{name} double" for name in FEATURES]]
    )
    train_pdf = (
        map_partitions(sample_df, extract_features, schema)
        .toArrow()
        .sort_by("lot")
        .to_pandas()
    )
    x = train_pdf[list(FEATURES)].to_numpy()
    y = train_pdf["label"].to_numpy()
    folds = train_pdf["fold"]

    trees = BoostedTrees.fit(x, y)
    if not len(y):
        return ToxicityModel(lexicon, trees, Isotonic(np.zeros(1), np.zeros(1)))
    margins = np.zeros(len(y))
    for fold in range(FOLDS):
        is_holdout = (folds == fold).to_numpy()
        margins[is_holdout] = BoostedTrees.fit(x[~is_holdout], y[~is_holdout]).margins(
            x[is_holdout]
        )
    return ToxicityModel(lexicon, trees, Isotonic.fit(margins, y))


def _sample_training_data(
    texts: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to `max_rows` distinct texts with `label`, `lot` (seeded text hash) and `fold`."""
    matched_labels = labels.join(texts, "doc_id", "left_semi").groupBy("doc_id")
    matched_labels = matched_labels.agg(F.max("label").alias("label"))
    sampled_labels = staged(
        matched_labels.orderBy(xxhash64(lit(seed), "doc_id")).limit(max_rows)
    )
    grouped_by_doc = texts.join(broadcast_if_small(sampled_labels), "doc_id").groupBy(
        "doc_id", "label"
    )
    grouped_by_text = grouped_by_doc.agg(F.max("text").alias("text")).groupBy("text")
    sample_df = grouped_by_text.agg(F.max("label").alias("label"))
    text_hash = xxhash64(lit(seed), "text")
    fold = pmod(text_hash, lit(FOLDS)).cast("int")
    return staged(sample_df.withColumns({"lot": text_hash, "fold": fold}))
