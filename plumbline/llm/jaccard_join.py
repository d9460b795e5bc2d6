"""Near-duplicate document detection: a self-join on the Jaccard similarity of word n-grams.

Each distinct text gets a MinHash signature, split into LSH bands (Broder 1997; Indyk and Motwani
1998). Texts that collide in a band are candidates, which are verified on their full n-gram sets.
There are no false positives, and a true pair is missed with probability at most `1 - recall`.

Only band hashes are shuffled for the whole corpus. A text in a shared bucket is then shuffled to
the group of the bucket's *leader* (its minimum id), once regardless of how many bands they share.
Each pair is verified only in the leader group of the first band in which it collides.

Documents with common boilerplate land in the same buckets without being similar. So before an
oversized group is tiled, texts with too many unique n-grams to reach the threshold are pruned.

Words are split on ASCII whitespace and lowercased. Edge cases:

- A text with fewer than n words is one n-gram. Null texts and texts without words are duplicates.
- Long texts are processed in pages, never truncated. Only verification holds a hash for every word.
- Rows are deduplicated by id, keeping the greatest text.
- A row with a null id is never linked, has a null `class_id` and is kept.
- `deduplicate` preserves all other columns, regardless of their names.
- Empty input produces an empty result.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    posexplode,
    when,
)

from plumbline.functions.columns import column
from plumbline.llm.support import linking
from plumbline.llm.support.arrays import (
    as_lists,
    as_matrix,
    hash_runs,
    mix,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
)
from plumbline.llm.support.tables import (
    broadcast_if_small,
    fits_broadcast,
    select_id_and_text,
    deduplicate_by_id,
    row_as_struct,
)
from plumbline.llm.support.tasks import Columns, flat_map_texts, map_texts
from plumbline.llm.support.texts import Texts
from plumbline.operators.grouping import join_per_group, join_salted
from plumbline.sources.scratch import staged

# A leader's bands are stored as a bitmask in a single long.
MAX_BANDS = 63

# Approximate limits on texts and total n-grams per slice of a large group, whichever is hit first.
SLICE_TEXTS = 256
SLICE_NGRAMS = 500_000

# A group with more slices is oversized: counting its n-grams costs less than its tiles might.
CROWDED_SLICES = 2

# Number of distinct n-grams per batch when counting intersections.
_NGRAM_BATCH_SIZE = 4096

# A tile with a very long text has its n-grams sorted in hash partitions of about this size.
_SORTED_AT_ONCE = 2**21


def choose_banding(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Choose (bands, rows) so a pair at the threshold is found with probability at least `recall`.

    Picks the longest bands that fit within `max_hashes`, to minimize false candidates.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, min(MAX_BANDS, max_hashes // rows) + 1):
            if (1 - threshold**rows) ** bands <= 1 - recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose word `n`-gram sets have Jaccard similarity of at least `threshold`."""

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    max_hashes: int = 256
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self):
        if self.n < 1:
            raise ValueError("an n-gram needs at least one word")
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return the number of bands and rows per band."""
        return choose_banding(self.threshold, self.recall, self.max_hashes)

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return one row per document: doc_id, n_links, class_id and kept.

        `n_links` counts the other similar documents, including exact duplicates. `class_id` is the
        minimum id in its connected component, and the document with that id is flagged `kept`.
        """
        return self._classes(deduplicate_by_id(docs, self.id_col, self.text_col))

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return pairs (left_id, right_id, similarity). Exact duplicates collapse to the min id."""
        _, _, tiles = self._candidates(
            deduplicate_by_id(docs, self.id_col, self.text_col)
        )
        return linking.find_similar_pairs(tiles, self._verify)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one document per duplicate cluster, preserving all columns."""
        docs = deduplicate_by_id(docs, self.id_col, self.text_col)
        duplicate_ids = staged(self._classes(docs).where(~col("kept")).select("doc_id"))
        keyed_docs = docs.select(
            column(self.id_col).alias("doc_id"), row_as_struct(docs)
        )
        return keyed_docs.join(
            broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
        ).select("row.*")

    def _classes(self, docs: DataFrame) -> DataFrame:
        clusters = linking.assign_duplicate_clusters(
            *self._candidates(docs), self._verify
        )
        return clusters.withColumnRenamed("id", "doc_id")

    def _candidates(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the document sketches, one representative per digest, and the tiles to verify."""
        texts = select_id_and_text(docs, self.id_col, self.text_col).withColumnRenamed(
            "doc_id", "id"
        )
        schema = "id long, digest binary, n_ngrams long, bands array<long>"
        sketches = map_texts(texts, self._sketch, schema)
        has_id = col("id").isNotNull()
        sketches = staged(sketches.withColumn("digest", when(has_id, col("digest"))))
        representatives = linking.deduplicate_by_digest(sketches, "n_ngrams", "bands")

        members = staged(
            _assign_leader_groups(representatives).join(
                representatives.drop("digest"), "id"
            )
        )
        members = self._without_loners(members, texts)
        with_text = texts.join(broadcast_if_small(members, 8 * self.banding()[0]), "id")
        tiles = linking.replicate_to_tiles(
            with_text, members.select("group", _load().alias("load"))
        )
        return sketches, representatives, tiles

    def _without_loners(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Prune texts from oversized groups if they cannot match any text in those groups.

        A text's similarity is bounded above by the fraction of its n-grams found in other texts.
        """
        size_aggs = [count("*").alias("_n"), F.sum(_load()).alias("load")]
        group_sizes = members.groupBy("group").agg(*size_aggs)
        oversized_groups = staged(
            group_sizes.where(col("load") > CROWDED_SLICES).drop("load")
        )
        if oversized_groups.isEmpty():
            return members
        flagged = join_per_group(members, oversized_groups, "group", "id", "left")
        candidates = staged(
            flagged.where("_n IS NOT NULL").select("id", "n_ngrams").distinct()
        )
        candidate_texts = texts.join(broadcast_if_small(candidates.select("id")), "id")
        postings = flat_map_texts(
            candidate_texts, self._ngram_holders, "ngram long, id long"
        )
        ngram_owners = postings.groupBy("ngram").agg(
            expr("IF(count(*) = 1, max(id), NULL) AS id")
        )
        unique_counts = ngram_owners.groupBy("id").count()
        max_similarity = (col("n_ngrams") - col("count")) / col("n_ngrams")
        prunable = candidates.join(unique_counts, "id").where(
            max_similarity < self.threshold
        )
        prunable = broadcast_if_small(
            staged(prunable.select("id", lit(True).alias("is_loner")))
        )
        remaining = flagged.join(prunable, "id", "left").where(
            "_n IS NULL OR is_loner IS NULL"
        )
        return staged(remaining.select(members.columns))

    def _ngram_holders(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield each distinct `ngram` per page with its text's `id`, or a null id if shared."""
        for ngrams, counts in self._ngram_pages(batch["text"]):
            order = np.argsort(ngrams)
            ids = np.repeat(batch["id"].to_numpy(), counts)[order]
            starts = run_offsets(ngrams[order])[:-1]
            is_shared = np.minimum.reduceat(ids, starts) < np.maximum.reduceat(
                ids, starts
            )
            yield {
                "ngram": ngrams[order[starts]].view(np.int64),
                "id": pa.array(ids[starts], mask=is_shared),
            }

    def _ngram_pages(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield n-gram hashes and per-text counts by page. Every text has at least one n-gram."""
        for page in Texts.of(pc.utf8_lower(texts)).paged(Texts.words, self.n - 1):
            words, in_page = page.spans, page.own > 0
            in_page[page.ending] = True
            counts = np.maximum(
                page.window_counts(self.n), in_page & (page.before == 0)
            )
            lengths = np.repeat(np.minimum(words.counts, self.n), counts)
            yield hash_runs(
                words.hashes(), concat_ranges(words.offsets[:-1], counts), lengths
            ), counts

    def _ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram hashes as a ragged array (values, offsets)."""
        ngrams, counts = zip(*self._ngram_pages(texts))
        return np.concatenate(ngrams), counts_to_offsets(sum(counts))

    def _sketch(self, batch: pa.RecordBatch) -> Columns:
        bands, rows = self.banding()
        # Multiplying by an odd number permutes the 32-bit integers.
        seeds = np.arange(bands * rows) + self.seed * self.max_hashes
        multipliers = mix(seeds).astype(np.uint32) | 1
        signatures = np.full((bands * rows, len(batch)), 2**32 - 1, np.uint32)
        digests = [hashlib.blake2b(digest_size=16) for _ in range(len(batch))]
        n_ngrams = 0
        for ngrams, counts in self._ngram_pages(batch["text"]):
            nonempty, hashes32 = np.flatnonzero(counts), ngrams.astype(np.uint32)
            starts = counts_to_offsets(counts)[nonempty]
            page_minima = [
                np.minimum.reduceat(hashes32 * multiplier, starts)
                for multiplier in multipliers
            ]
            signatures[:, nonempty] = np.minimum(signatures[:, nonempty], page_minima)
            for row, row_ngrams in zip(nonempty.tolist(), np.split(ngrams, starts[1:])):
                digests[row].update(row_ngrams)
            n_ngrams += counts
        buckets = np.repeat(mix(np.arange(bands))[:, None], len(batch), axis=1)
        for row in range(rows):
            buckets = mix(buckets ^ signatures[row::rows])
        return {
            "id": batch["id"],
            "digest": [digest.digest() for digest in digests],
            "n_ngrams": n_ngrams,
            "bands": as_lists(
                buckets.T.ravel().view(np.int64), bands * np.arange(len(batch) + 1)
            ),
        }

    def _verify(self, tile: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        left, right, same_slice = linking.split_tile(tile)
        buckets = as_matrix(tile["bands"])
        band_masks = tile["led"].to_numpy()
        candidates = _owned_collisions(buckets, band_masks, left, right)
        if same_slice:
            candidates &= left[:, None] < right
        if not candidates.any():
            return
        sizes, overlaps = _compute_overlaps(*self._ngrams(tile["text"]), left, right)
        similarity = overlaps / (sizes[left, None] + sizes[right] - overlaps)
        i, j = np.nonzero(candidates & (similarity >= self.threshold))
        yield left[i], right[j], similarity[i, j]


def _load() -> Column:
    """Return the fraction of a slice's capacity that a text uses."""
    return greatest(lit(1 / SLICE_TEXTS), col("n_ngrams") / SLICE_NGRAMS)


def _assign_leader_groups(representatives: DataFrame) -> DataFrame:
    """Return (id, group, led): each leader of a text's shared buckets, with its band bitmask."""
    banded = representatives.select("id", posexplode("bands").alias("band", "bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("id").alias("group"), count("*").alias("_n")
    )
    shared_buckets = staged(buckets.where("_n > 1"))
    if fits_broadcast(leaders := shared_buckets.drop("_n")):
        members = banded.join(broadcast(leaders), "bucket")
    else:
        members = join_salted(banded, shared_buckets, "bucket", "id")
    band_mask = bit_or(expr("shiftleft(1L, band)")).alias("led")
    return members.groupBy("id", "group").agg(band_mask)


def _owned_collisions(
    buckets: np.ndarray, band_masks: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs whose first colliding band belongs to this group's leader."""
    collisions = buckets[left, None] == buckets[right]
    return collisions.any(axis=2) & (
        band_masks[left, None] >> collisions.argmax(axis=2) & 1 == 1
    )


def _compute_overlaps(
    ngrams: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each row's n-gram set size and the intersection sizes between different rows."""
    n_partitions = len(ngrams) // _SORTED_AT_ONCE + 1
    sizes = 0
    overlaps = 0
    partition_ids = ngrams.astype(np.uint16) % n_partitions
    for partition_id in range(n_partitions):
        idx = np.flatnonzero(partition_ids == partition_id)
        partial = _compute_batch_overlaps(
            ngrams[idx], np.searchsorted(idx, offsets), left, right
        )
        sizes = sizes + partial[0]
        overlaps = overlaps + partial[1]
    return sizes, overlaps


def _compute_batch_overlaps(
    ngrams: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    n_rows = len(offsets) - 1
    order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[order]
    rows = np.repeat(np.arange(n_rows), np.diff(offsets))[order]
    distinct_idx = run_offsets(ngrams, rows)[:-1]
    ngrams = ngrams[distinct_idx]
    rows = rows[distinct_idx]
    sizes = np.bincount(rows, minlength=n_rows)

    doc_freqs = np.diff(run_offsets(ngrams))
    rows = rows[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    ngram_ids = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    bounds = counts_to_offsets(doc_freqs)
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(doc_freqs), _NGRAM_BATCH_SIZE):
        end = min(start + _NGRAM_BATCH_SIZE, len(doc_freqs))
        entries = slice(bounds[start], bounds[end])
        incidence = np.zeros((n_rows, end - start), np.float32)
        incidence[rows[entries], ngram_ids[entries] - start] = 1
        overlaps += incidence[left] @ incidence[right].T
    return sizes, overlaps
