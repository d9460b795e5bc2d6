"""Tests for the toxicity classifier and its components. All insults are synthetic test data."""

import random
import string
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from plumbline.llm.models import lexicon as lexicon_module
from plumbline.llm.models.abuse_features import FEATURES, abuse_features
from plumbline.llm.models.boosting import BoostedTrees, Isotonic
from plumbline.llm.models.lexicon import Lexicon, iter_normalized_words
from plumbline.llm.toxicity import ToxicityModel, fit_toxicity
from plumbline.sources.tables import create_small_table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, generate_words
from tests.support import physical_plan

INSULTS = ["snorgle", "blatherskite", "grünkopf"]


def text_of(doc_id: int) -> str:
    words = generate_words(20 + doc_id % 150, doc_id)
    if doc_id % 5 == 0:
        words.insert(doc_id % 17, random.Random(doc_id).choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def labels(spark):
    return lambda rows: create_small_table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(corpus, labels):
    docs = corpus(
        [(i, text_of(i)) for i in [*range(600), 0, 1]] + [(None, "a"), (601, None)]
    )
    label_rows = [(i, int(i % 5 == 0)) for i in range(602)] + [
        (None, 1),
        (3, None),
        (5, 0),
        (9999, 1),
    ]
    return fit_toxicity(docs, labels(label_rows), max_training_rows=500)


def test_classifies_unseen_documents_without_shuffle(corpus, model):
    scores_df = model.score(corpus([(i, text_of(i)) for i in range(1000, 1400)]))

    assert all(
        (row.score >= 0.3) == (doc_id % 5 == 0)
        for doc_id, row in collect_by_id(scores_df).items()
    )
    assert "Exchange" not in physical_plan(scores_df)


@pytest.mark.parametrize("insult", ["SN0RGL3!!", "snorgles", "«GRÜNKOPF»"])
def test_detects_obfuscated_and_inflected_insults_at_end_of_long_text(model, insult):
    clean_text = " ".join(generate_words(100_000, 1))

    assert (
        model.probabilities(pa.array([clean_text, f"{clean_text} {insult}"])) >= 0.3
    ).tolist() == [0, 1]


def test_learns_rare_insults_in_large_vocabulary(corpus, labels, monkeypatch):
    rng = random.Random(0)
    words = ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(40_150)]
    texts = [
        " ".join(rng.choices(words[150:], k=500) + [words[i // 3 % 150]] * (i % 3 == 0))
        for i in range(4500)
    ]
    use_counts_spy = Mock(wraps=lexicon_module._use_counts)
    monkeypatch.setattr(lexicon_module, "_use_counts", use_counts_spy)
    monkeypatch.setattr(lexicon_module, "TERMS_PER_PASS", 100_000)

    fitted_model = fit_toxicity(
        corpus(texts), labels((i, int(i % 3 == 0)) for i in range(4050))
    )

    flagged = fitted_model.probabilities(pa.array(texts[4050:])) >= 0.3
    batch_sizes = [len(call.args[1]) for call in use_counts_spy.call_args_list]
    assert len(batch_sizes) == 2 and sum(batch_sizes) > 150_000
    assert flagged[::3].mean() >= 0.95 and flagged.reshape(-1, 3)[:, 1:].mean() <= 0.02


def test_raises_when_lexicon_exceeds_max_terms(corpus, labels):
    docs = corpus(map(text_of, range(100)))
    label_rows = [(i, int(i % 5 == 0)) for i in range(100)]

    with pytest.raises(ValueError, match="more than 2 terms"):
        fit_toxicity(docs, labels(label_rows), max_terms=2)


def test_scores_edge_case_rows_and_drops_only_toxic_rows(corpus, model):
    rows = [
        *[(1, text) for text in EDGE_CASE_TEXTS],
        (None, "fine"),
        (None, text_of(5)),
    ]
    docs = corpus(rows)

    filtered_df = model.clean(docs, 0.3)

    assert [0 <= row.score <= 1 for row in model.score(docs).collect()] == [True] * len(
        rows
    )
    assert filtered_df.collect() == docs.collect()[:-1]
    assert model.score(corpus([])).collect() == []


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    texts = pa.array([text_of(i) for i in range(50)])

    model.save(spark, str(tmp_path / "model.json"))

    loaded_model = ToxicityModel.load(spark, str(tmp_path / "model.json"))
    assert np.array_equal(loaded_model.probabilities(texts), model.probabilities(texts))


@pytest.mark.parametrize(
    ("known", "score"), [([], 0), ([(0, 0), (1, 0)], 0), ([(0, 1), (1, 1)], 1)]
)
def test_single_class_or_empty_labels_produce_constant_score(
    corpus, labels, known, score
):
    fitted_model = fit_toxicity(corpus(["a b", "a c"]), labels(known))

    assert fitted_model.probabilities(pa.array(["a b", ""])).tolist() == [score, score]


def test_features_match_hand_computed_values():
    keys = next(iter_normalized_words(pa.array(["snorgle"]))).hashes()
    lexicon = Lexicon(keys, np.array([0.5]), np.array([True]))
    texts = pa.array(["YOU big sn0rgle!!", "snorgle sooo", ""])

    targeted, untargeted, empty = (
        dict(zip(FEATURES, row)) for row in abuse_features(texts, lexicon)
    )

    assert (targeted["core_hits"], targeted["core_density"], targeted["strength"]) == (
        1,
        1 / 3,
        0.5,
    )
    assert (targeted["second_person_proximity"], targeted["aimed_hits"]) == (1 / 3, 1)
    rates = [
        targeted[f"{kind}_rate"]
        for kind in ("capital", "shouting", "exclamation", "masked")
    ]
    assert rates == [3 / 17, 2 / 17, 2 / 17, 1 / 17]
    assert (untargeted["second_person_proximity"], untargeted["stretched_rate"]) == (
        0,
        1 / 12,
    )
    assert not any(empty.values())


def test_trees_learn_nonlinear_interaction():
    x = np.random.default_rng(0).uniform(-1, 1, (3000, 4))
    y = ((x[:, 0] > 0.3) != (x[:, 2] > -0.2)).astype(int)

    trees = BoostedTrees.fit(x[:2000], y[:2000])

    assert ((trees.margins(x[2000:]) > 0) == y[2000:]).mean() > 0.97


def test_isotonic_calibration_pools_violators_and_ties():
    calibrate = Isotonic.fit(
        np.array([1.0, 2, 3, 3, 4, 5]), np.array([0, 1, 0, 1, 0, 1])
    )

    assert calibrate(np.array([0, 1.5, 2, 4, 9])).tolist() == [0, 0.25, 0.5, 0.5, 1]


def test_isotonic_calibration_matches_max_min_formula():
    y = (np.random.default_rng(1).random(40) < np.linspace(0, 1, 40)).astype(int)

    calibrate = Isotonic.fit(np.arange(40.0), y)

    for i in range(40):
        expected = max(
            min(y[start:end].mean() for end in range(i + 1, 41))
            for start in range(i + 1)
        )
        assert calibrate(np.array(i)) == pytest.approx(expected)


def test_boosting_matches_exhaustive_split_search():
    rng = np.random.default_rng(2)
    x = rng.integers(0, 20, (400, 3)).astype(float)
    y = (rng.random(400) < x[:, 0] * x[:, 1] / 400).astype(int)
    margins = np.full(400, np.log((y.sum() + 0.5) / (400.5 - y.sum())))

    def fit_predict_tree(
        node_mask: np.ndarray, probs: np.ndarray, depth: int
    ) -> np.ndarray:
        def leaf_weight(mask: np.ndarray) -> float:
            return (y - probs) @ mask / ((probs * (1 - probs)) @ mask + 1)

        splits = [
            (node_mask & (values <= threshold), node_mask & (values > threshold))
            for values in x.T
            for threshold in range(19)
        ]
        candidates = [
            (node_mask,),
            *[split for split in splits if depth and min(map(sum, split)) >= 3],
        ]
        best_split = max(
            candidates,
            key=lambda split: sum(
                leaf_weight(mask) * (y - probs) @ mask for mask in split
            ),
        )
        return (
            sum(fit_predict_tree(mask, probs, depth - 1) for mask in best_split)
            if depth
            else leaf_weight(node_mask) * node_mask
        )

    for _ in range(4):
        margins += 0.2 * fit_predict_tree(
            np.ones(400, bool), 1 / (1 + np.exp(-margins)), 2
        )

    assert BoostedTrees.fit(x, y, trees=4, depth=2).margins(x) == pytest.approx(margins)
