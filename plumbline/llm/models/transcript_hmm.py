"""A hidden Markov model of chat transcripts, with one time step per line.

The hidden state is the speaker's role, and whether the line opens a turn, continues it or is blank.
The observed features are the line's speaker marker, indentation, length and final character, which
are assumed independent given the state. Markers are therefore evidence rather than hard rules: a
marker inside a turn can be overruled, and a turn with a missing or unknown marker can be detected.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Common speaker names for each role.
ROLE_ALIASES = {
    "system": ("system", "sys", "developer", "context"),
    "user": (
        "user",
        "human",
        "customer",
        "question",
        "q",
        "prompt",
        "instruction",
        "me",
    ),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "model",
        "agent",
        "answer",
        "a",
        "response",
    ),
    "tool": ("tool", "function", "observation"),
}
ROLES = tuple(ROLE_ALIASES)

# Regex templates for a marker at the start of a line, with {} for the speaker's name.
MARKER_STYLES = (
    r"<\|im_start\|>{}$",
    r"<\|?{}\|?>",
    r"\[{}\]:?",
    r"#+ {}(?::|$)",
    r"\*\*{}(?::\*\*|\*\*:)",
    r"{}:(?= |$)",
)

OPENS, CONTINUES, BLANK = range(3)

# Each role has these three consecutive states. The last state is for blank lines before any turn.
START_STATE = 3 * len(ROLES)
N_STATES = START_STATE + 1

_SPEAKER_PATTERN = r"([^\W\d_]\w{0,23})"
_TIMESTAMP_PATTERN = r"(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?"
_MARKER_REGEX = re.compile(
    rf"[ \t]*{_TIMESTAMP_PATTERN}(?:{'|'.join(s.format(_SPEAKER_PATTERN) for s in MARKER_STYLES)}) ?"
)
_ROLE_BY_ALIAS = {
    name: role for role, names in enumerate(ROLE_ALIASES.values()) for name in names
}

# The four features share one index space. A marker value encodes a style and a role, or no marker.
_UNKNOWN_ROLE = len(ROLES)
_NO_MARKER = (len(ROLES) + 1) * len(MARKER_STYLES)
_BLANK_LINE = _NO_MARKER + 1
_FLUSH = _BLANK_LINE + 1
_INDENTED = _BLANK_LINE + 2
_LENGTH, _N_LENGTHS = _INDENTED + 1, 12
_ENDING, _ENDINGS = _LENGTH + _N_LENGTHS, ".?!:"
_N_VALUES = _ENDING + len(_ENDINGS) + 1
_FEATURE_OFFSETS = (0, _FLUSH, _LENGTH, _ENDING)

# The count matrix has one row per state: transition counts followed by emission counts.
COUNTS_SHAPE = (N_STATES, N_STATES + _N_VALUES)


def extract_line_features(lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the four feature values and the marker length for each line."""
    observations = np.empty((len(lines), 5), np.int32)
    for i, line in enumerate(lines):
        marker = _MARKER_REGEX.match(line)
        stripped = line.rstrip()
        if marker:
            role = _ROLE_BY_ALIAS.get(marker[marker.lastindex].lower(), _UNKNOWN_ROLE)
            marker_code = role * len(MARKER_STYLES) + marker.lastindex - 1
        else:
            marker_code = _NO_MARKER if stripped else _BLANK_LINE
        observations[i] = (
            marker_code,
            _INDENTED if line.startswith((" ", "\t", ">")) else _FLUSH,
            _LENGTH + min(len(stripped).bit_length(), _N_LENGTHS - 1),
            _ENDING + _ENDINGS.find(stripped[-1:] or " ") + 1,
            marker.end() if marker else 0,
        )
    return observations[:, :4], observations[:, 4]


def count_events(states: np.ndarray, features: np.ndarray, before: int) -> np.ndarray:
    """Count transitions and emissions over consecutive lines, skipping unknown (negative) states."""
    counts = np.zeros(COUNTS_SHAPE, np.int64)
    previous = np.append(before, states)[:-1]
    known = states >= 0
    np.add.at(
        counts, (previous[known & (previous >= 0)], states[known & (previous >= 0)]), 1
    )
    np.add.at(counts, (states[known, None], N_STATES + features[known]), 1)
    return counts


@dataclass(frozen=True)
class TranscriptModel:
    """Transition and emission log-probabilities for each state."""

    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray | int = 0) -> "TranscriptModel":
        """Build a model from smoothed counts. The prior alone parses clearly marked transcripts."""
        transitions, emissions = np.split(counts + _build_prior(), [N_STATES], axis=1)
        features = np.split(emissions, _FEATURE_OFFSETS[1:], axis=1)
        with np.errstate(divide="ignore"):
            log_probs = [
                np.log(part / part.sum(axis=1, keepdims=True))
                for part in (transitions, *features)
            ]
        return cls(log_probs[0], np.hstack(log_probs[1:]))

    def transfer(self, features: np.ndarray) -> np.ndarray:
        """Return the best path score over the lines for each (preceding state, final state) pair."""
        scores = np.where(np.eye(N_STATES), 0, -np.inf)
        for log_likelihood in self._evidence(features):
            scores = (scores[:, :, None] + self.transitions).max(
                axis=1
            ) + log_likelihood
        return scores

    def decode(
        self, features: np.ndarray, before: int, final_state: int | None
    ) -> np.ndarray:
        """Return the most likely states, given the preceding state and an optional final state."""
        steps = (
            self.transitions + log_likelihood
            for log_likelihood in self._evidence(features)
        )
        return viterbi(steps, before, final_state)

    def role_chances(
        self, features: np.ndarray, before: int, final_state: int | None
    ) -> np.ndarray:
        """Compute each line's posterior role probabilities with the forward-backward algorithm."""
        transition_probs = np.exp(self.transitions)
        likelihoods = np.exp(self._evidence(features))
        posteriors = np.empty_like(likelihoods)
        message = np.arange(N_STATES) == before
        for i, likelihood in enumerate(likelihoods):
            message = message @ transition_probs * likelihood
            posteriors[i] = message = message / message.sum()
        message = (
            np.ones(N_STATES)
            if final_state is None
            else np.arange(N_STATES) == final_state
        )
        for i in reversed(range(len(likelihoods))):
            posteriors[i] *= message
            message = transition_probs @ (message * likelihoods[i])
            message /= message.sum()
        by_role = (
            posteriors[:, :START_STATE]
            .reshape(len(posteriors), len(ROLES), 3)
            .sum(axis=2)
        )
        return by_role / posteriors.sum(axis=1, keepdims=True)

    def _evidence(self, features: np.ndarray) -> np.ndarray:
        return sum(self.emissions.T[values] for values in features.T)


def viterbi(steps, before: int, final_state: int | None = None) -> np.ndarray:
    """Return the highest-scoring state sequence, given one transition score matrix per step."""
    scores = np.where(np.arange(N_STATES) == before, 0, -np.inf)
    backpointers = []
    for step in steps:
        candidates = scores[:, None] + step
        backpointers.append(candidates.argmax(axis=0).astype(np.uint8).tobytes())
        scores = candidates.max(axis=0)
    state = scores.argmax() if final_state is None else final_state
    path = np.empty(len(backpointers), int)
    for i in reversed(range(len(backpointers))):
        path[i], state = state, backpointers[i][state]
    return path


def _build_prior() -> np.ndarray:
    prior = np.zeros(COUNTS_SHAPE)
    transitions = prior[:, :N_STATES]
    emissions = prior[:, N_STATES:]
    system, user, assistant, tool = range(len(ROLES))
    likely_next_role = {system: user, user: assistant, assistant: user, tool: assistant}

    emissions[:, _FLUSH:] = 1
    transitions[:, OPENS:START_STATE:3] = 0.1
    transitions[START_STATE, [3 * system, 3 * user, START_STATE]] = 0.5, 2, 0.5
    emissions[START_STATE, _BLANK_LINE] = 1
    for role, next_role in likely_next_role.items():
        opens, continues, blank = states = 3 * role + np.arange(3)
        transitions[states[:, None], [3 * next_role, continues, blank]] = 2, 3, 1
        markers = np.full((len(ROLES) + 1, len(MARKER_STYLES)), 0.001)
        emissions[continues, :_NO_MARKER] = markers.ravel()
        markers[[role, _UNKNOWN_ROLE]] = [[2], [0.2]]
        emissions[opens, :_NO_MARKER] = markers.ravel()
        emissions[continues, _UNKNOWN_ROLE * len(MARKER_STYLES) : _NO_MARKER] = 0.3
        emissions[[opens, continues], _NO_MARKER] = 0.2, 10
        emissions[opens, [_FLUSH, _INDENTED]] = 10, 0.001
        emissions[blank, _BLANK_LINE] = 1
    return prior
