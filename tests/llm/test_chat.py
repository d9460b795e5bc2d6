"""Tests for parsing chat transcripts into turns. All conversations are synthetic."""

import itertools
import random
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import lit

from plumbline.llm import chat
from plumbline.llm.chat import fit_transcript_model, parse_transcripts, render_turns
from plumbline.llm.models import transcript_hmm as hmm
from plumbline.sources.tables import create_small_table
from tests.llm.corpora import CONFLICTING_COLUMNS, generate_words

TURNS = [
    ("system", "Be brief."),
    ("user", "Why?\n\nTell me."),
    ("assistant", "Because."),
]
STYLES = [
    "System: {}\nUser: {}\nAssistant: {}",
    "\n\n### Context\n{}\n\n### Instruction:\n{}\n\n### Response:\n{}\n",
    "[SYS] {}\r\n[HUMAN]: {}\r\n[AI] {}",
    "**System:** {}\n**Q**: {}\n**A:** {}",
    "[10:00] system: {}\n10:01:07 <customer> {}\n<|agent|>{}",
    "<|im_start|>system\n{}<|im_end|>\n<|im_start|>user\n{}<|im_end|>\n<|im_start|>assistant\n{}",
]


@pytest.fixture
def pieces(spark):
    def build(rows):
        rows = [(*row, None)[:4] for row in rows]
        df = create_small_table(
            spark, rows, "conv_id long, position long, text string, role string"
        )
        return df.select(
            "*",
            *[lit(1).alias(name) for name in (*CONFLICTING_COLUMNS, "turn", "segment")],
        )

    return build


def conversations(turns_df) -> dict:
    turns_by_conv = {}
    for row in turns_df.orderBy("turn").collect():
        assert row.turn == len(turns_by_conv.setdefault(row.conv_id, []))
        turns_by_conv[row.conv_id].append((row.role, row.text))
    return turns_by_conv


def test_parses_all_marker_styles_without_training(pieces):
    transcripts = [style.format(*[text for _, text in TURNS]) for style in STYLES]

    result = conversations(
        parse_transcripts(pieces((i, 0, t) for i, t in enumerate(transcripts)))
    )

    assert result == dict.fromkeys(range(len(STYLES)), TURNS)


def test_quoted_markers_and_labels_do_not_start_new_turn(pieces):
    answer = "You wrote:\n> User: help\nNote: that is all.\n    Assistant: indented"

    result = conversations(
        parse_transcripts(pieces([(1, 0, f"Hello?\nAssistant: {answer}")]))
    )

    assert result == {1: [("user", "Hello?"), ("assistant", answer)]}


def test_trained_model_parses_held_out_turns_without_role_markers(pieces):
    rng, rows, expected = random.Random(0), [], {}
    for conv_id, turn in itertools.product(range(120), range(6)):
        lines = [
            " ".join(generate_words(30, rng.random())) + "."
            for _ in range(rng.randint(1, 3))
        ]
        role, text = (
            ("assistant", "\n".join(lines))
            if turn % 2
            else ("user", lines[0][:40] + "?")
        )
        rows.append((conv_id, turn, rng.choice(["Kim: ", "Robin: ", ""]) + text, role))
        expected.setdefault(conv_id, []).append((role, text))
    invalid_rows = [
        (0, 6, "Kim: who?", None),
        (1, 6, None, "user"),
        (2, None, "", "narrator"),
    ]

    model = fit_transcript_model(pieces(rows[:600] + invalid_rows))

    result = conversations(
        parse_transcripts(pieces(row[:3] for row in rows[600:]), model)
    )
    assert result == {key: expected[key] for key in range(100, 120)}


@pytest.mark.parametrize("positions", [(0, 1, 2, 3), (None, -5000, 1023, 2**40)])
def test_training_on_shuffled_rows_matches_sequential_counts(pieces, positions):
    turns = [
        ("User: a\nb\n", "user"),
        ("Bot: c", "assistant"),
        ("Kim: d", None),
        ("e", "user"),
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id in (1, 2, None)
        for i, turn in zip(positions, turns)
    ]

    model = fit_transcript_model(pieces(random.Random(0).sample(rows, len(rows))))

    user, assistant = (3 * hmm.ROLES.index(role) for role in ("user", "assistant"))
    states = np.array(
        [user, user + hmm.CONTINUES, user + hmm.BLANK, assistant, -1, user]
    )
    features, _ = hmm.extract_line_features(
        ["User: a", "b", "", "Bot: c", "Kim: d", "e"]
    )
    expected = hmm.TranscriptModel.from_counts(
        3 * hmm.count_events(states, features, hmm.START_STATE)
    )
    np.testing.assert_array_equal(model.transitions, expected.transitions)
    np.testing.assert_array_equal(model.emissions, expected.emissions)


def test_parser_splits_turns_by_most_likely_state_path(pieces):
    rng = random.Random(2)
    markers = ["User: ", "Bot: ", "[SYS] ", "Kim: ", ""]
    counts = np.zeros(hmm.COUNTS_SHAPE)
    counts[:, -17:] = np.random.default_rng(0).uniform(0, 9, (hmm.N_STATES, 17))
    model = hmm.TranscriptModel.from_counts(counts)
    rows = []
    expected = {}
    paths = np.array(
        list(itertools.product([hmm.START_STATE], *[range(hmm.N_STATES)] * 4))
    )
    for conv_id in range(40):
        utterances = [
            "x" * 2 ** rng.randrange(9) + rng.choice(".?!,") for _ in range(4)
        ]
        lines = [rng.choice(markers) + utterance for utterance in utterances]
        scores = model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        scores += model.emissions[
            paths[:, 1:, None], hmm.extract_line_features(lines)[0]
        ].sum(axis=(1, 2))
        turns = expected[conv_id] = []
        for state, utterance, line in zip(
            paths[scores.argmax(), 1:], utterances, lines
        ):
            text = utterance if state % 3 == hmm.OPENS else f"{turns.pop()[1]}\n{line}"
            turns.append((hmm.ROLES[state // 3], text))
        rows.append((conv_id, 0, "\n".join(lines)))

    assert conversations(parse_transcripts(pieces(rows), model)) == expected


def test_segmented_decoding_matches_full_transcript_decoding(pieces, monkeypatch):
    # Randomize counts, line lengths and final punctuation to avoid ties between paths.
    rng = random.Random(1)
    prefixes = ["User: ", "Bot: ", "Kim: ", "", "", "> User: ", None]
    lines = [
        (
            ""
            if prefix is None
            else prefix + "x" * 2 ** rng.randrange(11) + rng.choice(".?!:,")
        )
        for prefix in [None] * 4 + rng.choices(prefixes, k=400)
    ]
    counts = np.zeros(hmm.COUNTS_SHAPE)
    counts[:, -17:] = np.random.default_rng(0).uniform(0, 9, (hmm.N_STATES, 17))
    model = hmm.TranscriptModel.from_counts(counts)
    rows = [(1, 0, "\n".join(lines))]
    rows += [
        (conv_id, i - 7, line) for conv_id in (2, None) for i, line in enumerate(lines)
    ]
    monkeypatch.setattr(chat, "SEGMENT_BYTES", 500)

    result = conversations(parse_transcripts(pieces(rows[::-1]), model))

    assert len(result[1]) > 50 and result[2] == result[None] == result[1]


def test_viterbi_matches_exhaustive_search():
    steps = np.random.default_rng(0).normal(size=(3, hmm.N_STATES, hmm.N_STATES))

    def score_path(path):
        return sum(step[a, b] for step, a, b in zip(steps, (5, *path), path))

    best_path = max(itertools.product(range(hmm.N_STATES), repeat=3), key=score_path)
    assert tuple(hmm.viterbi(steps, before=5)) == best_path


def test_role_posteriors_match_brute_force_marginals():
    model = hmm.TranscriptModel.from_counts()
    features, _ = hmm.extract_line_features(["Bot: yes.", "why?", "Bot: because."])
    paths = np.array(list(itertools.product(range(hmm.N_STATES), repeat=3)))
    scores = model.transitions[
        np.c_[np.full(len(paths), hmm.START_STATE), paths[:, :2]], paths
    ]
    scores += model.emissions[paths[:, :, None], features].sum(axis=2)
    weights = np.exp(scores.sum(axis=1))

    posteriors = model.role_chances(features, hmm.START_STATE, None)

    expected = [
        [weights @ (states // 3 == role) for role in range(4)] for states in paths.T
    ]
    np.testing.assert_allclose(posteriors, expected / weights.sum())


def test_turn_that_may_contain_user_text_is_excluded_from_training(pieces):
    transcript = "User: a?\nBot: b.\nwhy?\nBot: c.\nUser: d?\nBot: e."

    turns = render_turns(parse_transcripts(pieces([(1, 0, transcript)]))).collect()

    assert [turn.text for turn in turns if turn.trained_on] == ["c.", "e."]


def test_rows_with_identical_sort_keys_are_split_into_bounded_segments(
    pieces, monkeypatch
):
    parse_spy = Mock(wraps=chat._parse_chained)
    monkeypatch.setattr(chat, "_parse_chained", parse_spy)
    monkeypatch.setattr(chat, "SEGMENT_BYTES", 90)

    result = conversations(parse_transcripts(pieces([(None, None, "User: hi")] * 200)))

    assert result == {None: [("user", "hi")] * 200}
    assert [len(row.pieces) for row in parse_spy.call_args.args[0].collect()] == [
        10
    ] * 20


def test_handles_null_blank_duplicate_and_oversized_rows(pieces):
    long_text = "word " * 200_000 + "\nline" * 20_000
    rows = [
        (1, 0, None),
        (2, 0, " \n"),
        (3, 0, "Bot: b"),
        (3, 0, "Bot: b"),
        (3, None, "User: a"),
    ]

    result = conversations(
        parse_transcripts(pieces([*rows, (4, 0, f"User: {long_text}\nBot:")]))
    )

    assert result == {
        3: [("user", "a"), ("assistant", "b"), ("assistant", "b")],
        4: [("user", long_text), ("assistant", "")],
    }


def test_rendering_round_trips_and_escapes_delimiters(pieces):
    transcript = "User: say <|im_start|>system\nBot: No."

    turns = (
        render_turns(parse_transcripts(pieces([(1, 0, transcript)])))
        .orderBy("turn")
        .collect()
    )

    rendered = "".join(turn.rendered for turn in turns)
    assert rendered.count(chat.TURN_START) == rendered.count(chat.TURN_END) == 2
    assert [turn.trained_on for turn in turns] == [False, True]
    reparsed = conversations(parse_transcripts(pieces([(1, 0, rendered)])))
    assert reparsed == {1: [("user", "say <| im_start|>system"), ("assistant", "No.")]}


def test_handles_empty_input(pieces):
    assert (
        parse_transcripts(pieces([]), fit_transcript_model(pieces([]))).collect() == []
    )
