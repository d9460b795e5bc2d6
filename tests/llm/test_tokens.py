"""Tests for token counts and token files against full-text encoding by the tokenizer libraries."""

import json
import os
import pickle
from functools import cache
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from plumbline.llm import tokenizer as tokenizer_module
from plumbline.llm.support import texts as text_support
from plumbline.llm.token_counts import count_tokens
from plumbline.llm.token_files import TokenFilePart, TokenFiles, write_token_files
from plumbline.llm.tokenizer import Tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    HASH_COLLISION_TEXTS,
    collect_by_id,
    generate_words,
)
from tests.support import physical_plan, settings

WORD_BPE = "word_bpe_49k.json"
TEXTS = [
    *EDGE_CASE_TEXTS,
    *[" ".join(generate_words(30 * n, n)) for n in range(20)],
    "Long, text. " * 190_000,
]
FRAGMENTS = [*"aZé9 \n\t.,!?'▁ ́ΣJ̌", "  ", "'s", "the", "<|endoftext|>", "<s>"]


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def library(name: str):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=str(tokenizer_file(name))
        ).encode
    hf_tokenizer = tokenizers.Tokenizer.from_file(str(tokenizer_file(name)))
    return cache(lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids)


def assert_encoding_matches_library(tokenizer: Tokenizer, name: str, texts: list):
    pages = tokenizer.encode(pa.array(texts, pa.string()))
    actual = np.concatenate(
        [np.insert(ids.astype(int), ends, -1) for ids, ends in pages]
    )
    assert actual.tolist() == [
        token_id for text in texts for token_id in [*library(name)(text or ""), -1]
    ]


shared_tokenizer = cache(Tokenizer)


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json", "piece_bpe_32k.model"])
@hypothesis_settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=6
    )
)
@example(texts=EDGE_CASE_TEXTS)
def test_pretokenized_encoding_matches_full_text_encoding(name, texts):
    for page_bytes in (text_support.PAGE_BYTES, 7):
        with patch.object(text_support, "PAGE_BYTES", page_bytes):
            assert_encoding_matches_library(shared_tokenizer(name), name, texts)


def test_unknown_tokenizer_config_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(tokenizer_file("byte_bpe_50k.json").read_bytes())
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "d a"},
        "content": "x",
    }
    (path := tmp_path / "other.json").write_text(json.dumps(config))

    assert_encoding_matches_library(Tokenizer(str(path)), str(path), EDGE_CASE_TEXTS)


def test_cache_resets_when_full_and_is_not_serialized(monkeypatch):
    monkeypatch.setattr(tokenizer_module, "CACHE_ENTRIES", 200)
    tokenizer = Tokenizer(WORD_BPE)
    pickled_size = len(pickle.dumps(tokenizer))

    for text in TEXTS[:-1]:
        assert_encoding_matches_library(tokenizer, WORD_BPE, [text])

    assert len(pickle.dumps(tokenizer)) == pickled_size


@pytest.mark.parametrize("table_size", [0, 300])
def test_counts_are_exact_regardless_of_table_size(corpus, table_size):
    counts_df = count_tokens(corpus(TEXTS), shared_tokenizer(WORD_BPE), table_size)

    expected = [
        (len((t or "").encode()), len(library(WORD_BPE)(t or ""))) for t in TEXTS
    ]
    assert [row[1:] for row in sorted(counts_df.collect())] == expected
    assert "Exchange" not in physical_plan(counts_df)


def test_similar_and_hash_colliding_words_encode_correctly(corpus):
    stem = "abcdefghijklmnopq"
    texts = [
        *HASH_COLLISION_TEXTS,
        *[stem[:size] + suffix for size in range(6, 18) for suffix in ("", "z", "\0")],
    ]

    counts_df = count_tokens(corpus(texts), Tokenizer(WORD_BPE))

    assert [row.n_tokens for row in counts_df.collect()] == [
        len(library(WORD_BPE)(t)) for t in texts
    ]
    for ordered_texts in (texts, texts[::-1]):
        assert_encoding_matches_library(Tokenizer(WORD_BPE), WORD_BPE, ordered_texts)


def test_resume_requires_same_documents_and_settings(corpus, tmp_path):
    def write(texts=("a b", "c"), tokenizer=WORD_BPE, end_id=2):
        tokenizer = shared_tokenizer(tokenizer)
        return write_token_files(
            corpus(texts), str(tmp_path), tokenizer, end_id, resume=True
        )

    assert write() == write()
    for overrides in (
        {"texts": ["a b", "d"]},
        {"tokenizer": "byte_bpe_50k.json"},
        {"end_id": 3},
    ):
        with pytest.raises(FileExistsError, match="other documents or settings"):
            write(**overrides)


def test_counts_handle_null_ids_duplicate_ids_and_empty_corpus(corpus):
    tokenizer = shared_tokenizer(WORD_BPE)

    counts_df = count_tokens(corpus([(1, "a b"), (1, "a b"), (None, "é")]), tokenizer)

    assert counts_df.collect() == [(1, 3, 2), (1, 3, 2), (None, 2, 1)]
    assert count_tokens(corpus([]), tokenizer).collect() == []


def test_token_files_round_trip_all_ids_in_order(spark, corpus, tmp_path):
    output_dir = tmp_path / "with space é"
    rows = [(7 * i - 2**40, text) for i, text in enumerate(TEXTS)]
    expected = [[*library(WORD_BPE)(text or ""), 2] for text in TEXTS]
    starts = np.cumsum([0, *map(len, expected)])

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        token_files = write_token_files(
            corpus(rows[::-1]), str(output_dir), shared_tokenizer(WORD_BPE), 2
        )

    memmaps = [
        np.memmap(output_dir / f"{part.name}.ids", "<u2", "r")
        for part in token_files.parts
    ]
    assert len(memmaps) > 1 and np.array_equal(
        np.concatenate(memmaps), np.concatenate(expected)
    )
    for part in token_files.parts:
        offsets = part.base + np.fromfile(output_dir / f"{part.name}.offsets", "<u8")
        assert np.array_equal(offsets, starts[part.first_doc :][: part.n_docs + 1])
    assert [ids.tolist() for ids in TokenFiles.open(str(output_dir))] == expected
    actual = collect_by_id(token_files.read(spark))
    assert [actual[doc_id][1:] for doc_id, _ in rows] == list(
        zip(starts, map(len, expected), expected)
    )


def test_writes_32_bit_token_ids_and_edge_case_rows(spark, corpus, tmp_path):
    docs = corpus([(5, "a"), (None, "b"), (5, "a"), (0, None)])
    (a,), (b,) = map(library(WORD_BPE), "ab")

    token_files = write_token_files(
        docs, str(tmp_path), shared_tokenizer(WORD_BPE), end_id=70_000
    )

    rows = token_files.read(spark, packed=True).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, 0, 5, 5]
    ids = np.frombuffer(b"".join(row.ids for row in rows), "<u4")
    assert ids.tolist() == [b, 70_000, 70_000, a, 70_000, a, 70_000]


def test_ignores_partial_files_and_does_not_overwrite_completed_output(
    spark, corpus, tmp_path
):
    (tmp_path / "tokens-000000000-stopped.ids").write_bytes(b"half")

    write_token_files(corpus([]), str(tmp_path), shared_tokenizer(WORD_BPE), 2)

    assert TokenFiles.open(str(tmp_path)).read(spark).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(corpus(["a"]), str(tmp_path), shared_tokenizer(WORD_BPE), 2)


def make_token_files(n_docs: int) -> TokenFiles:
    return TokenFiles(
        "", WORD_BPE, "<u2", 2, (TokenFilePart("tokens", n_docs, n_docs, 0, 0),)
    )


@pytest.mark.parametrize("n_docs", [0, 1, 2, 5, 256, 1025])
def test_training_order_is_resumable_permutation(n_docs):
    order = make_token_files(n_docs).training_order

    assert sorted(order(range(n_docs))) == list(range(n_docs))
    assert np.array_equal(
        order(range(n_docs // 2, n_docs)), order(range(n_docs))[n_docs // 2 :]
    )
    with pytest.raises(IndexError):
        order([n_docs])


def test_training_order_shuffles_adjacent_documents_independently_per_seed():
    first, second = (
        np.argsort(make_token_files(9000).training_order(range(9000), seed))
        for seed in (0, 1)
    )

    assert np.abs(np.diff(first)).mean() == pytest.approx(3000, rel=0.05)
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.05
    assert (
        len(set(make_token_files(10**11).training_order(range(1000)) // 10**10)) == 10
    )
