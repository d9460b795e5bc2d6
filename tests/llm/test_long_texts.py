"""Test that paged text processing preserves results and bounds working memory for any text length."""

import random
import tracemalloc
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pytest

from plumbline.llm import jaccard_join, mixing, periodic_runs, substring_dedup
from plumbline.llm.models.abuse_features import abuse_features
from plumbline.llm.models.lexicon import (
    Lexicon,
    iter_normalized_words,
    extract_term_occurrences,
)
from plumbline.llm.support import texts as text_support
from plumbline.llm.tokenizer import Tokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, generate_words, words_of

WINDOW = 12
SEARCH = substring_dedup._DuplicateWindowSearch(WINDOW)
JOIN = jaccard_join.JaccardJoin()

# Lexicon containing a single synthetic insult.
LEXICON = Lexicon(
    next(iter_normalized_words(pa.array(["snorgle"]))).hashes(),
    np.full(1, 0.5),
    np.ones(1),
)


def make_record_batch(
    texts: list[str], marked_positions: list[list[int]]
) -> pa.RecordBatch:
    """Build a record batch of texts, their IDs and bitmaps of the marked word positions."""
    bitmaps = []
    for starts in marked_positions:
        blocks = dict.fromkeys(sorted(start // 64 for start in starts), 0)
        for start in starts:
            blocks[start // 64] |= 1 << start % 64
        bitmaps.append(list(blocks.items()))
    bitmaps = pa.array(
        bitmaps, pa.list_(pa.struct({"block": pa.int32(), "bits": pa.uint64()}))
    )
    ids = list(range(len(texts)))
    return pa.record_batch({"doc_id": ids, "id": ids, "text": texts, "marks": bitmaps})


def occurrences(find, chunk: pa.RecordBatch) -> list[tuple]:
    """Return a sorted list of (key, check, doc_id, start) for every occurrence that `find` hashes."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(substring_dedup, "_combine", lambda *columns, **_: zip(*columns))
        return sorted(row for page in find(chunk) for row in page)


def overlaps(chunk: pa.RecordBatch) -> list:
    row_indices = np.arange(len(chunk))
    ngrams = JOIN._ngrams(chunk["text"])
    return [
        values.tolist()
        for values in jaccard_join._compute_overlaps(*ngrams, row_indices, row_indices)
    ]


def listed(step, chunk: pa.RecordBatch) -> list[dict]:
    return pa.table(step(chunk)).to_pylist()


RESULTS = {
    "sizes": partial(listed, mixing._add_word_count),
    "sketches": partial(listed, JOIN._sketch),
    "overlaps": overlaps,
    "anchors": partial(occurrences, SEARCH.anchors),
    "windows": partial(occurrences, SEARCH.extend),
    "cuts": partial(listed, SEARCH.cut),
    "runs": partial(listed, partial(periodic_runs._collapse_chunk, 6, 4)),
    "squares": partial(listed, partial(periodic_runs._collapse_chunk, 2, 2)),
    "abuse": lambda chunk: abuse_features(chunk["text"], LEXICON).tolist(),
    "terms": lambda chunk: sorted(zip(*extract_term_occurrences(chunk["text"]))),
}


@pytest.mark.parametrize("name", RESULTS)
@pytest.mark.parametrize("page_bytes", [1, 97, 1000])
def test_results_are_independent_of_page_size(monkeypatch, name, page_bytes):
    rng = random.Random(page_bytes)
    fragments = [
        "you ",
        "SN0RGLE!! ",
        "a b " * 9,
        "é\n",
        "sooo\t ",
        "x" * 150,
        " " * 120,
        "w1 w2 w3 ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=size)) for size in [0, 1, 2, 3, 9, 120] * 4
    ]
    texts += EDGE_CASE_TEXTS[1:]
    rng.shuffle(texts)
    window_starts = [range(len(words_of(text)) - WINDOW + 1) for text in texts]
    chunk = make_record_batch(
        texts, [[i for i in starts if rng.random() < 0.06] for starts in window_starts]
    )
    expected = RESULTS[name](chunk)

    monkeypatch.setattr(text_support, "PAGE_BYTES", page_bytes)
    monkeypatch.setattr(jaccard_join, "_SORTED_AT_ONCE", 500)

    assert expected and RESULTS[name](chunk) == expected


def drain(pages) -> None:
    for _ in pages:
        pass


tokenizer = cache(partial(Tokenizer, "word_bpe_49k.json"))

# Each step and its memory budget for text copies and n-gram hashes, as a multiple of the text size.
STEPS = {
    "sizes": (mixing._add_word_count, 1),
    "sketches": (JOIN._sketch, 1),
    "holders": (lambda chunk: drain(JOIN._ngram_holders(chunk)), 1),
    "anchors": (lambda chunk: drain(SEARCH.anchors(chunk)), 1),
    "windows": (lambda chunk: drain(SEARCH.extend(chunk)), 1),
    "cuts": (SEARCH.cut, 2),
    "runs": (partial(periodic_runs._collapse_chunk, 6, 4), 3),
    "abuse": (lambda chunk: abuse_features(chunk["text"], LEXICON), 2),
    "terms": (lambda chunk: extract_term_occurrences(chunk["text"]), 2),
    "tokens": (lambda chunk: drain(tokenizer().encode(chunk["text"])), 1),
}


@pytest.fixture(scope="module")
def fifty_megabytes() -> pa.RecordBatch:
    words = np.array([f"{word:6}" for word in generate_words(5000, 0)], "S6")
    text = np.random.default_rng(0).choice(words, 50_000_000 // 6).tobytes().decode()
    drain(tokenizer().encode(pa.array(["warm"])))
    return make_record_batch([text], [list(range(0, 8_000_000, 100))])


@pytest.mark.parametrize("name", STEPS)
def test_peak_memory_stays_within_budget(fifty_megabytes, name):
    step, memory_factor = STEPS[name]

    tracemalloc.start()
    try:
        step(fifty_megabytes)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert peak_bytes < memory_factor * 50_000_000 + 32 * text_support.PAGE_BYTES


def test_operators_detect_matches_across_page_boundaries(corpus):
    words = generate_words(400_000, 1)
    boundary = " ".join(words)[: text_support.PAGE_BYTES].count(" ")
    words[boundary - 200 : boundary + 200] = ["again", "and"] * 200
    docs_df = corpus(
        [
            " ".join(doc_words)
            for doc_words in (words[boundary - 300 : boundary + 300], words, words[9:])
        ]
    )

    deduped = collect_by_id(substring_dedup.remove_repeated_passages(docs_df))
    runs = collect_by_id(periodic_runs.collapse_runs(docs_df).drop("text"))
    classes = collect_by_id(JOIN.classes(docs_df))

    assert (
        deduped[1].removed == [(boundary - 300, boundary + 300)]
        and deduped[2].text == ""
    )
    assert runs[1].runs == [(boundary - 200, 400, 2)]
    assert [classes[i].class_id for i in range(3)] == [0, 1, 1]
