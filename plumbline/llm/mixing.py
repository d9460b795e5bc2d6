"""Mix data sources to target weights using balanced sampling (the cube method).

A source's sampling rate is its target size divided by its actual size. Each document gets
floor(rate) copies, plus one more with probability equal to the fractional part. The cube method
(Deville and Tillé 2004) selects the extra copies. Its *flight phase* moves the inclusion
probabilities in a random walk along the null space of the balancing equations, preserving the
source's expected word and document counts as each probability reaches 0 or 1. The flight phase runs
independently on hash-partitioned blocks of a source, then again on their combined undecided rows.
The *landing phase* rounds the last dozen probabilities so as to best preserve the balance.

A document's size is its word count, split on ASCII whitespace. Results depend only on the rows
and the seed, not on row order or partitioning. Edge cases:

- A null text has size 0 and is sampled at its source's rate. Long texts are never truncated.
- A null source is treated as a regular source. A source with no words has target 0 and no output.
- Each row is a separate sampling unit, even if its id is null or duplicated.
- Other columns pass through `mix`, regardless of their names.
- Empty input produces an empty result.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from plumbline.functions.columns import column, literal
from plumbline.llm.support.tables import (
    broadcast_if_small,
    select_id_and_text,
    add_row_offsets,
    row_as_struct,
)
from plumbline.llm.support.tasks import Columns, batch_to_columns, map_groups, map_texts
from plumbline.llm.support.texts import Texts
from plumbline.operators.grouping import join_null_safe, join_per_group, top_per_group
from plumbline.sources.scratch import staged
from plumbline.sources.tables import create_small_table

# Approximate rows per flight-phase block, and the maximum left undecided in each block.
BLOCK_ROWS = 256
LANDING_ROWS = 12

# The landing phase treats an error below this fraction of the source's target as exact.
LANDING_TOLERANCE = 1e-4

_ROUNDING_TOLERANCE = 1e-9


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but `LANDING_ROWS` probabilities, preserving expectations, sum and weighted sum."""
    probs = probs.copy()
    while len(undecided := np.flatnonzero((probs > 0) & (probs < 1))) > LANDING_ROWS:
        # Two constraints leave each triple one degree of freedom. Update disjoint triples together.
        n_triples = min(len(undecided) // 3, len(undecided) - LANDING_ROWS)
        triples = undecided[: 3 * n_triples].reshape(-1, 3)
        direction = np.cross(np.ones(3), sizes[triples])
        direction[~direction.any(axis=1)] = (1, -1, 0)
        current = probs[triples]
        forward = _max_step_size(current, direction)
        backward = _max_step_size(current, -direction)
        step = np.where(
            rng.random(n_triples) * (forward + backward) < backward, forward, -backward
        )
        updated = current + step[:, None] * direction
        at_boundary = np.abs(updated - updated.round()) < _ROUNDING_TOLERANCE
        probs[triples] = np.where(at_boundary, updated.round(), updated)
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, tolerance: float, rng: np.random.Generator
) -> np.ndarray:
    """Round the remaining probabilities, with a word count error within `tolerance` if possible.

    Candidate roundings are then filtered to those that best preserve the document count, and one
    is sampled in proportion to its likelihood.
    """
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    undecided_probs = probs[undecided]
    roundings = np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    for weights, max_error in (
        (sizes[undecided], tolerance),
        (np.ones(len(undecided)), 0.999),
    ):
        errors = np.abs(((roundings - undecided_probs) * weights).sum(axis=1))
        roundings = roundings[
            errors <= max(errors.min() + _ROUNDING_TOLERANCE, max_error)
        ]
    likelihoods = np.where(roundings, undecided_probs, 1 - undecided_probs).prod(axis=1)
    rounded = probs.copy()
    rounded[undecided] = roundings[
        rng.choice(len(roundings), p=likelihoods / likelihoods.sum())
    ]
    return rounded


@dataclass(frozen=True)
class SourceMixer:
    """Allocates `budget` times the corpus word count across sources according to `weights`.

    Weights are either a mapping by source (missing sources get 0) or a sequence that is cycled over
    the sources in code point order, nulls last. Each target is capped at `max_repeats` times its
    source's size; the excess is redistributed by weight to the other sources, up to their caps.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf for value in [*weights, self.budget]
        ):
            raise ValueError(
                "there must be weights, and they and the budget cannot be negative"
            )
        if self.max_repeats < 1:
            raise ValueError("a document must be allowed at least once")

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, source, size, source_size, target, copies, taken words) per document."""
        return self._sample(docs).select(
            *["doc_id", "source", "size", "source_size", "target", "copies"],
            (col("copies") * col("size")).alias("taken"),
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return the sampled documents with all columns, each repeated according to the plan."""
        join_keys = ["doc_id", "lot"]
        aggs = [F.sum("copies").alias("copies"), count("*").alias("twins")]
        sampled = staged(
            self._sample(docs).groupBy(*join_keys).agg(*aggs).where("copies > 0")
        )
        rows = self._lots(docs, row_as_struct(docs)).select(*join_keys, "row")
        mixed = join_null_safe(
            rows, broadcast_if_small(sampled.where("twins = 1")), join_keys
        )
        if (duplicates := sampled.where("twins > 1")).count():
            # Deduplicate rows that share a join key, keeping one with their combined copy count.
            duplicates = join_null_safe(rows, broadcast_if_small(duplicates), join_keys)
            deduped = top_per_group(
                duplicates, join_keys, [col("row").cast("string")], 1, "rank"
            )
            mixed = mixed.union(deduped.drop("rank"))
        return mixed.select("row", explode(sequence(lit(1), "copies"))).select("row.*")

    def _lots(self, docs: DataFrame, *extra_cols: Column) -> DataFrame:
        source = column(self.source_col).cast("string").alias("source")
        texts = select_id_and_text(
            docs, self.id_col, self.text_col, source, *extra_cols
        )
        return texts.withColumn(
            "lot", xxhash64(lit(self.seed), "doc_id", "text", "source")
        )

    def _sample(self, docs: DataFrame) -> DataFrame:
        schema = "doc_id long, lot long, source string, size long"
        sizes = staged(map_texts(self._lots(docs), _add_word_count, schema))
        sources = self._targets(sizes)
        rate = coalesce(try_divide("target", "source_size"), lit(0.0))
        rows = join_per_group(sizes, sources, "source", "lot").withColumns(
            {"copies": floor(rate), "chance": rate - floor(rate)}
        )

        # `_n` bounds each source's undecided row count; `max_rows` is the bound for any source.
        decided = []
        max_rows = sources.agg(F.max("_n")).first()[0] or 1
        while max_rows:
            n_blocks = ceil(col("_n") / BLOCK_ROWS)
            block = pmod(xxhash64("lot", lit(len(decided))), n_blocks)
            rows = rows.withColumns({"block": block, "_n": n_blocks * LANDING_ROWS})
            updated = map_groups(
                rows,
                ["source", "block"],
                _run_block_flight_phase,
                rows.schema.toNullable(),
            )
            updated = staged(updated)
            decided.append(updated.where(col("chance").isin(0, 1)))
            rows = updated.where(~col("chance").isin(0, 1))
            max_rows = (
                math.ceil(max_rows / BLOCK_ROWS) * LANDING_ROWS
                if max_rows > BLOCK_ROWS
                else 0
            )
        copies = col("copies") + col("chance").cast("long")
        return reduce(DataFrame.union, decided).withColumn("copies", copies)

    def _targets(self, sizes: DataFrame) -> DataFrame:
        """Return (source, source_size, _n, target), where `_n` is the source's row count."""
        aggs = [F.sum("size").alias("source_size"), count("*").alias("_n")]
        sources = self._weigh(sizes.groupBy("source").agg(*aggs))
        weight = col("weight")
        cap = col("source_size") * float(self.max_repeats)

        # Water-filling: raise the words per unit of weight until no more sources reach their cap.
        scale = 0.0
        while True:
            is_capped = weight * scale >= cap
            total_words, capped_words, uncapped_weight = sources.agg(
                F.sum("source_size"),
                F.sum(when(is_capped, cap)),
                F.sum(when(~is_capped, weight)),
            ).first()
            next_scale = (
                (self.budget * total_words - (capped_words or 0)) / uncapped_weight
                if uncapped_weight
                else scale
            )
            if next_scale <= scale * (1 + 1e-12):
                return sources.withColumn("target", least(weight * scale, cap)).drop(
                    "weight"
                )
            scale = next_scale

    def _weigh(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            pairs = [(source, float(weight)) for source, weight in self.weights.items()]
            weights = create_small_table(
                sources.sparkSession, pairs, "source string, weight double"
            )
            return staged(
                join_null_safe(sources, weights, "source", "left").fillna({"weight": 0})
            )
        cycle = literal([float(weight) for weight in self.weights], "array<double>")
        ranked = add_row_offsets(sources, asc_nulls_last("source"), "rank")
        return ranked.withColumn("weight", cycle[col("rank") % len(self.weights)]).drop(
            "rank"
        )


def _add_word_count(chunk: pa.RecordBatch) -> Columns:
    pages = Texts.of(chunk["text"]).paged(Texts.words)
    return batch_to_columns(chunk) | {"size": sum(page.own for page in pages)}


def _run_block_flight_phase(block: pa.RecordBatch) -> Columns:
    # Sorting balances similar-sized documents against each other, which also stratifies by size.
    block = block.sort_by(
        [("size", "descending"), ("lot", "ascending"), ("chance", "ascending")]
    )
    sizes = block["size"].to_numpy().astype(float)
    max_undecided = block["_n"][0].as_py()
    rng = np.random.default_rng(
        [int(block["lot"].to_numpy().view(np.uint64).sum()), max_undecided]
    )
    probs = run_flight_phase(block["chance"].to_numpy(), sizes, rng)
    if max_undecided == LANDING_ROWS:
        probs = run_landing_phase(
            probs, sizes, LANDING_TOLERANCE * block["target"][0].as_py(), rng
        )
    return batch_to_columns(block) | {"chance": probs}


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return each row's largest step along `direction` that keeps its probabilities in [0, 1]."""
    distance = np.where(direction > 0, 1 - probs, probs)
    with np.errstate(divide="ignore"):
        return (distance / np.abs(direction)).min(axis=1)
