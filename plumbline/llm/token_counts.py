"""Exact token counts using a two-tier map-side lookup. Pre-tokens are never shuffled.

The first tier is a broadcast hash table of token counts for frequent pre-tokens. Misses are encoded
by the tokenizer library and stored in a per-worker cache. The table is built from a sample of
documents; its contents affect only performance, never the counts.

Edge cases: null text is treated as empty and has no tokens, texts are never truncated, and every
input row produces an output row, even with a null or duplicate id. Other columns are ignored,
regardless of name. Empty input produces an empty result.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from plumbline.llm.support.arrays import row_sums
from plumbline.llm.support.hash_table import KeyIndexer
from plumbline.llm.support.tables import select_id_and_text
from plumbline.llm.support.tasks import (
    Columns,
    map_partitions,
    map_texts,
    iter_text_chunks,
)
from plumbline.llm.support.texts import Spans
from plumbline.llm.tokenizer import Tokenizer

# Each task emits at most `table_size` candidates, which bounds the data collected to the driver.
_SAMPLE_TASKS = 4

_MAX_LENGTH = np.iinfo(np.int8).max
_KEY_COLUMNS = ["low", "high"]


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    table_size: int = 2**17,
    sample_docs: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with doc_id, n_bytes (UTF-8) and n_tokens.

    The broadcast lookup table holds up to `table_size` pre-tokens, at 25 bytes each.
    """
    sc = docs.sparkSession.sparkContext
    texts = select_id_and_text(docs, id_col, text_col)
    tokenizer_bc = sc.broadcast(tokenizer)
    sample_df = texts.sample(min(1.0, sample_docs / max(texts.count(), 1)), seed=0)
    lookup_bc = sc.broadcast(
        build_token_count_lookup(sample_df, tokenizer_bc, table_size)
    )

    def count_page_tokens(pretokens: Spans) -> np.ndarray:
        keys, (indexer, lookup_lengths) = pretokens.keys(), lookup_bc.value
        indices = indexer.get(keys)
        lengths = lookup_lengths[indices].astype(np.int64)
        misses = np.flatnonzero(indices == KeyIndexer.MISSING)
        lengths[misses] = tokenizer_bc.value.lengths(pretokens, misses, keys[misses])
        return row_sums(lengths, pretokens.offsets)

    def count_chunk_tokens(chunk: pa.RecordBatch) -> Columns:
        pages = tokenizer_bc.value.pretokens(chunk["text"])
        return {
            "doc_id": chunk["doc_id"],
            "n_bytes": pc.binary_length(chunk["text"]),
            "n_tokens": sum(count_page_tokens(page.spans) for page in pages),
        }

    return map_texts(
        texts, count_chunk_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def build_token_count_lookup(
    sample_df: DataFrame, tokenizer_bc: Broadcast, table_size: int
) -> tuple[KeyIndexer, np.ndarray]:
    """Index the approximate top `table_size` pre-tokens by frequency in the sample's `text` column.

    Returns the indexer and each pre-token's token count, plus a trailing sentinel entry for misses.
    """

    def merge_top_k(*count_frames: pd.DataFrame | None) -> pd.DataFrame:
        grouped = pd.concat(count_frames).groupby(
            _KEY_COLUMNS, as_index=False, sort=False
        )
        return grouped.agg({"n": "sum", "length": "first"}).nlargest(table_size, "n")

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        top_k = None
        pages_by_chunk = (
            tokenizer_bc.value.pretokens(chunk["text"])
            for chunk in iter_text_chunks(batches)
        )
        for page in chain.from_iterable(pages_by_chunk):
            keys = page.spans.keys()
            indices, first_indices = KeyIndexer(len(keys)).add(keys)
            lengths = tokenizer_bc.value.lengths(
                page.spans, first_indices, keys[first_indices]
            )
            page_counts = pd.DataFrame(
                keys[first_indices].view(np.int64), columns=_KEY_COLUMNS
            )
            page_counts = page_counts.assign(n=np.bincount(indices), length=lengths)
            top_k = merge_top_k(top_k, page_counts[lengths <= _MAX_LENGTH])
        if top_k is not None:
            yield top_k

    repartitioned_df = sample_df.select("text").repartition(_SAMPLE_TASKS)
    candidates_df = map_partitions(
        repartitioned_df, find_candidates, "low long, high long, n long, length byte"
    )
    top_pretokens = merge_top_k(candidates_df.toArrow().to_pandas())
    indexer = KeyIndexer(table_size)
    _, row_indices = indexer.add(top_pretokens[_KEY_COLUMNS].to_numpy().view(np.uint64))
    return indexer, np.pad(top_pretokens["length"].to_numpy()[row_indices], (0, 1))
