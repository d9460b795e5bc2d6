"""Benchmark decontamination of training documents by winnowing, using only DataFrame functions.

A *window* is a sequence of consecutive words from a benchmark item; an item shorter than the window
size forms a single window. A document word is a hit if it falls within an occurrence of a window.

Winnowing (Schleimer, Wilkerson and Aiken 2003) hashes every k-gram and keeps the minimum hash of
each *stretch* (a sliding range of k-grams) as a fingerprint. Stretches are no longer than a window,
so every occurrence of a window shares a fingerprint with it, while only about two in seven k-grams
are joined. Each fingerprint hit is then expanded to candidate windows, which are matched exactly.

The benchmark fingerprints are broadcast if they fit. Otherwise a fixed-size Bloom filter is
broadcast, and only the fingerprints that pass it are shuffled, with salting for skewed keys.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Edge cases:

- A null text or one without words has no windows. Long texts are never truncated.
- Every document row produces an output row, even if its id is null or duplicated.
- Items with the same id count as one. An item with a null id produces hits but is not listed.
- `clean` preserves all other columns, regardless of their names.
- An empty benchmark produces no hits, and an empty document table produces an empty result.
"""

import string
from collections import ChainMap
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from plumbline.functions.columns import column
from plumbline.llm.support.bloom import flag_possible_members
from plumbline.llm.support.tables import (
    broadcast_if_small,
    fits_broadcast,
    select_id_and_text,
    skew_safe_join,
    text_or_empty,
    row_as_struct,
)
from plumbline.operators.grouping import join_null_safe
from plumbline.sources.scratch import staged

# Java regex matches listed characters with a bit set, several times faster than a union of ranges.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)

# Winnow texts in overlapping pages so that a per-position row never carries a whole long text.
_PAGE_WORDS = 256

# The text hash distinguishes documents with duplicate or null ids.
_DOC_KEYS = ["doc_id", "text_hash"]
_POSITION_KEYS = [*_DOC_KEYS, "start"]


@dataclass(frozen=True)
class _Winnowing:
    """Fingerprinting scheme for windows of the given `lengths`, each at least `k` words."""

    k: int
    lengths: tuple[int, ...]

    @property
    def stretch(self) -> int:
        """The number of k-grams in the shortest window."""
        return min(self.lengths) - self.k + 1

    def kgrams(
        self, word_hash: Callable[[int], Column], first: int = 0
    ) -> dict[str, Column]:
        """Return named k-gram hashes up to the end of a stretch, given the i-th word's hash."""
        return {
            f"kgram_{self.k}_{start + 1}": xxhash64(
                *map(word_hash, range(start, start + self.k))
            )
            for start in range(first, self.stretch)
        }

    def new_fingerprint(self) -> Column:
        """Return the stretch's minimum hash, or null if it carries over from the previous stretch.

        Reads the columns from `kgrams(first=-1)`. A minimum is new if it just entered the stretch
        or the previous one just left, so it carries over fewer than `stretch` times in a row.
        """
        outgoing, *overlap, incoming = map(col, self.kgrams(lit, first=-1))
        changed = least(outgoing, incoming) <= _least(overlap) if overlap else lit(True)
        return when((col("at") == 0) | changed, _least([*overlap, incoming]))

    def extensions(self, hits: Column, words: Column) -> list[Column]:
        """For each length, return candidate windows (start, end, phrase) at matched stretches."""
        hit_starts = F.filter(hits, lambda hit: hit["k"] == self.k)["start"]
        stretches = transform(
            hit_starts, lambda pos: sequence(pos, pos + self.stretch - 1)
        )
        starts = array_distinct(flatten(stretches))

        def build_windows(length: int) -> Column:
            def build_window(start: Column) -> Column:
                phrase = _extract_phrase(words, start, length).alias("phrase")
                return struct(
                    start.alias("start"), (start + length).alias("end"), phrase
                )

            return transform(
                F.filter(starts, lambda pos: pos + length <= size(words)), build_window
            )

        return [build_windows(length) for length in self.lengths]


@dataclass(frozen=True)
class Decontaminator:
    """Finds benchmark windows of `window` words in documents, using `k`-word fingerprints."""

    window: int = 10
    k: int = 5
    id_col: str = "doc_id"
    text_col: str = "text"
    item_id_col: str = "item_id"
    item_text_col: str = "text"

    def __post_init__(self):
        if not 1 <= self.k <= self.window:
            raise ValueError("k must be at least 1 and at most the window")

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per document: doc_id, n_words, n_hit, spans and item_ids.

        `spans` lists the ranges of matched word positions, zero-based and end-exclusive. `item_ids`
        lists the benchmark items with a matching window, as sorted strings.
        """
        word_counts, matches = self._search(docs, benchmark)
        positions = flatten(collect_set(sequence("start", col("end") - 1)))
        doc_hits = matches.groupBy(*_DOC_KEYS).agg(
            sort_array(array_distinct(positions)).alias("hit"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        doc_hits = doc_hits.withColumns(
            {"n_hit": size("hit"), "spans": _positions_to_spans(col("hit"))}
        )
        return join_null_safe(
            word_counts, staged(doc_hits.drop("hit")), _DOC_KEYS, "left"
        ).select(
            "doc_id",
            col("n_words").cast("long"),
            coalesce("n_hit", lit(0)).cast("long").alias("n_hit"),
            coalesce("spans", array()).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
        )

    def clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the documents that contain no benchmark window, preserving all columns."""
        _, matches = self._search(docs, benchmark)
        contaminated = broadcast_if_small(staged(matches.select(*_DOC_KEYS).distinct()))
        keyed_docs = self._keyed(docs, row_as_struct(docs))
        return join_null_safe(keyed_docs, contaminated, _DOC_KEYS, "left_anti").select(
            "row.*"
        )

    def _keyed(self, docs: DataFrame, *extra_cols: Column) -> DataFrame:
        texts = select_id_and_text(docs, self.id_col, self.text_col, *extra_cols)
        return texts.withColumn("text_hash", xxhash64("text"))

    def _search(
        self, docs: DataFrame, benchmark: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return `n_words` per document row, and all window matches (start, end, item_ids)."""
        windows = self._windows(benchmark)
        schemes = self._winnowings(windows)
        texts = self._keyed(docs)
        probed = _match_fingerprints(
            _compute_fingerprints(texts, schemes),
            _window_fingerprints(windows, schemes),
        )

        hits = collect_set(struct("k", "start")).alias("hits")
        candidate_docs = staged(probed.where("is_hit").groupBy(*_DOC_KEYS).agg(hits))
        candidate_docs = join_null_safe(
            texts, broadcast_if_small(candidate_docs, 32 * size("hits")), _DOC_KEYS
        )
        window_arrays = [
            arr
            for scheme in schemes
            for arr in scheme.extensions(col("hits"), col("words"))
        ]
        candidate_windows = candidate_docs.withColumn(
            "words", _words(col("text"))
        ).select(*_DOC_KEYS, inline(concat(*window_arrays)))
        window_bytes = octet_length("phrase") + 32 * size("item_ids")
        matches = skew_safe_join(
            candidate_windows,
            windows,
            "phrase",
            _POSITION_KEYS,
            variable_bytes=window_bytes,
        )
        return probed.where("is_first").select(*_DOC_KEYS, "n_words"), matches

    def _windows(self, benchmark: DataFrame) -> DataFrame:
        """Return the distinct benchmark windows as (phrase, length, item_ids)."""
        items = benchmark.select(
            column(self.item_id_col).cast("string").alias("item_id"),
            _words(text_or_empty(self.item_text_col)).alias("words"),
        ).where(size("words") > 0)
        length = least(size("words"), lit(self.window))
        starts = sequence(lit(0), size("words") - length)
        phrases = explode(
            transform(starts, lambda pos: _extract_phrase(col("words"), pos, length))
        )
        windows = items.select(
            "item_id", length.alias("length"), phrases.alias("phrase")
        )
        item_ids = sort_array(collect_set("item_id")).alias("item_ids")
        return staged(windows.groupBy("phrase", "length").agg(item_ids))

    def _winnowings(self, windows: DataFrame) -> list[_Winnowing]:
        """Build one scheme for all windows of at least k words, plus one per shorter length."""
        lengths = sorted({self.window, *windows.agg(collect_set("length")).first()[0]})
        short_schemes = [
            _Winnowing(length, (length,)) for length in lengths if length < self.k
        ]
        return [
            *short_schemes,
            _Winnowing(self.k, tuple(lengths[len(short_schemes) :])),
        ]


def _compute_fingerprints(texts: DataFrame, schemes: list[_Winnowing]) -> DataFrame:
    """Compute each text's fingerprints (k, start, fingerprint), with one flagged `is_first`."""
    hashes = col("hashes")
    pos = col("at")
    longest_scheme = schemes[-1]
    n_positions = greatest(size(hashes), lit(1))
    pages = transform(
        sequence(lit(1), n_positions, lit(_PAGE_WORDS)),
        lambda start: F.slice(hashes, start, _PAGE_WORDS + min(longest_scheme.lengths)),
    )
    positions = (
        texts.select(*_DOC_KEYS, _hash_words(_words(col("text"))).alias("hashes"))
        .select(*_DOC_KEYS, size(hashes).alias("n_words"), pages.alias("pages"))
        .select(
            *_DOC_KEYS, "n_words", posexplode_outer("pages").alias("page", "hashes")
        )
        .withColumn("k", explode(lit([scheme.k for scheme in schemes])))
        .withColumn(
            "at", explode(sequence(lit(0), least(n_positions, lit(_PAGE_WORDS)) - 1))
        )
    )

    # Put each hash in its own column, and use explode to stop filter pushdown from inlining them.
    # Otherwise the generated method is too large for the JVM to compile.
    word_hashes = {
        f"word_{i + 1}": get(hashes, pos + i)
        for i in range(-1, min(longest_scheme.lengths))
    }
    kgrams = ChainMap(
        *[scheme.kgrams(lambda i: col(f"word_{i + 1}"), -1) for scheme in schemes]
    )
    fingerprint = coalesce(
        *[when(col("k") == scheme.k, scheme.new_fingerprint()) for scheme in schemes]
    )
    start = col("page") * _PAGE_WORDS + pos
    is_first = (start == 0) & (col("k") == longest_scheme.k)
    return (
        positions.withColumns(word_hashes)
        .withColumns(dict(kgrams))
        .withColumn("found", fingerprint)
        .withColumn("fingerprint", explode(array("found")))
        .where(col("fingerprint").isNotNull())
        .withColumns({"start": start, "is_first": is_first})
        .select(*_DOC_KEYS, "n_words", "k", "fingerprint", "start", "is_first")
    )


def _window_fingerprints(windows: DataFrame, schemes: list[_Winnowing]) -> DataFrame:
    """Return the distinct `fingerprint` values from the first stretch of each window."""
    fingerprint_exprs = []
    for scheme in schemes:
        kgrams = scheme.kgrams(lambda i: get("hashes", i))
        fingerprint_exprs.append(
            when(col("length").isin(*scheme.lengths), _least(list(kgrams.values())))
        )
    hashed = windows.withColumn("hashes", _hash_words(split("phrase", " ")))
    fingerprints = hashed.select(coalesce(*fingerprint_exprs).alias("fingerprint"))
    return staged(fingerprints.distinct())


def _match_fingerprints(
    doc_fingerprints: DataFrame, benchmark_fingerprints: DataFrame
) -> DataFrame:
    """Return the positions of document fingerprints found in the benchmark, flagged `is_hit`.

    Each text's first fingerprint is retained even if unmatched, to preserve its word count.
    """
    benchmark_fingerprints = benchmark_fingerprints.withColumn("is_hit", lit(True))
    if not fits_broadcast(benchmark_fingerprints):
        flagged = flag_possible_members(
            doc_fingerprints, benchmark_fingerprints, "fingerprint", "may_hit"
        )
        doc_fingerprints = staged(flagged.where("is_first OR may_hit").drop("may_hit"))
    probed = skew_safe_join(
        doc_fingerprints, benchmark_fingerprints, "fingerprint", _POSITION_KEYS, "left"
    )
    return staged(probed.where("is_first OR is_hit").drop("fingerprint"))


def _words(text: Column) -> Column:
    return array_remove(split(text, f"[{_SEPARATORS}]+"), "")


def _hash_words(words: Column) -> Column:
    # Unicode lowercasing is faster than A-Z only; the exact match rejects any false positives.
    return transform(words, lambda word: xxhash64(lower(word)))


def _least(values: list[Column]) -> Column:
    return least(*values) if len(values) > 1 else values[0]


def _extract_phrase(words: Column, start: Column, length: Column | int) -> Column:
    phrase = concat_ws(" ", F.slice(words, start + 1, length))
    return translate(phrase, string.ascii_uppercase, string.ascii_lowercase)


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into (start, end) ranges."""
    next_positions = transform(positions, lambda position: position + 1)
    return zip_with(
        array_except(positions, next_positions),
        array_except(next_positions, positions),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
