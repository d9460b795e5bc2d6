"""Parse raw chat transcripts into canonical turns: infer roles with Viterbi, then render ChatML.

A transcript arrives as *pieces* (conv_id, position, text) of one or more complete lines: a single
row, a row per line, or anything in between. Pieces need not align with turns. Long transcripts are
split into *segments* of about 1 MB, and a task holds at most one segment of a transcript. Each is
first reduced to its best path scores between entry and exit states. A Viterbi pass over these
summaries resolves the boundary states, giving a most likely path through the whole transcript.

Edge cases:

- Null text has no lines, and a transcript with only blank lines has no turns. Nothing is truncated.
- Null is a valid conversation id, and null positions sort first.
- Ties on position are broken by text, or by role in training. Duplicates are all counted.
- Training skips turns with a null or unknown role. If no turns remain, the model is the prior.
- Other columns are ignored, regardless of name.
- Empty input produces an empty result.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    inline,
    left,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    rtrim,
    sort_array,
    struct,
    when,
)

from plumbline.functions.columns import column
from plumbline.llm.models import transcript_hmm as hmm
from plumbline.llm.models.transcript_hmm import TranscriptModel
from plumbline.llm.support.arrays import as_matrix, counts_to_offsets
from plumbline.llm.support.tables import add_row_offsets
from plumbline.llm.support.tasks import (
    Columns,
    batch_to_columns,
    extend_schema,
    map_groups,
    map_partitions,
    map_texts,
)
from plumbline.operators.grouping import join_null_safe, join_per_group
from plumbline.sources.scratch import staged

# Target segment size. A segment may exceed it by less than one piece.
SEGMENT_BYTES = 2**20

# An assistant turn is used for training if every line has at least this role probability.
MIN_CONFIDENCE = 0.9

# ChatML turn delimiters.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_SEGMENT_KEYS = ["conv_id", "segment"]
_LINE_BREAK = re.compile(r"\r?\n")
_FRAGMENTS_SCHEMA = (
    "n_opened long, "
    "fragments array<struct<number: long, role: string, text: string, confidence: double>>"
)


def fit_transcript_model(
    turns: DataFrame,
    id_col: str = "conv_id",
    position_col: str = "position",
    text_col: str = "text",
    role_col: str = "role",
) -> TranscriptModel:
    """Fit the HMM on role-labeled pieces, each containing one raw turn with its marker.

    Lines are counted map-side. Only each turn's first and last states are shuffled, to count
    transitions between turns. Positions are used only for ordering.
    """
    turns = _select_pieces(
        turns, id_col, position_col, text_col, column(role_col).alias("role")
    )
    keys_df = turns.select("conv_id", "position")
    fields = "first int, last int, counts array<long>"
    counts_df = map_texts(turns, _count_within_turns, extend_schema(keys_df, fields))
    # Otherwise identical turns are interchangeable; the tiebreaker lets them spread across tasks.
    counts_df = staged(counts_df.withColumn("tie", monotonically_increasing_id()))
    within_turn_df = counts_df.select(posexplode("counts").alias("cell", "n"))

    ordered_df = add_row_offsets(
        counts_df.drop("counts"), struct(*counts_df.drop("counts").columns), "number"
    )
    prev_df = ordered_df.selectExpr(
        "number + 1 AS number", "conv_id AS its_id", "last AS its_last"
    )
    prev_state = coalesce(
        expr("IF(its_id <=> conv_id, its_last, NULL)"), lit(hmm.START_STATE)
    )
    transitions_df = ordered_df.join(prev_df, "number", "left").withColumn(
        "before", prev_state
    )
    flat_index = col("before") * hmm.COUNTS_SHAPE[1] + col("first")
    cross_turn_df = transitions_df.where("before >= 0 AND first >= 0").select(
        flat_index, lit(1)
    )

    counts = np.zeros(hmm.COUNTS_SHAPE)
    for flat_index, n in (
        within_turn_df.union(cross_turn_df).groupBy("cell").sum("n").collect()
    ):
        counts.flat[flat_index] = n
    return TranscriptModel.from_counts(counts)


def parse_transcripts(
    pieces: DataFrame,
    model: TranscriptModel | None = None,
    id_col: str = "conv_id",
    position_col: str = "position",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per parsed turn: conv_id, turn (zero-based), role, text and confidence.

    The role marker, closing ChatML delimiter and surrounding blank lines are stripped from the
    text. `confidence` is the minimum posterior probability of the role across the turn's lines,
    conditioned on each line's segment and its boundary states.
    """
    model = model or TranscriptModel.from_counts()
    pieces, size = (
        _select_pieces(pieces, id_col, position_col, text_col),
        octet_length("text") + 1,
    )
    sizes_df = pieces.groupBy("conv_id").agg(
        count("*").alias("_n"), F.sum(size).alias("bytes")
    )
    oversized_df = staged(
        sizes_df.where((col("_n") > 1) & (col("bytes") > SEGMENT_BYTES))
    )
    if oversized_df.count() == 0:
        return _clean_turn_text(
            _parse_single_segment(_group_into_segments(pieces, lit(0)), model)
        )
    single_segment_df, multi_segment_df = (
        join_per_group(pieces, oversized_df, "conv_id", ["position", "text"], how)
        for how in ("left_anti", "left_semi")
    )
    offsets_df = add_row_offsets(
        multi_segment_df, struct(*multi_segment_df.columns), "offset", size
    )
    segments = staged(
        _group_into_segments(offsets_df, expr(f"offset DIV {SEGMENT_BYTES}"))
    )
    parsed_dfs = _parse_single_segment(
        _group_into_segments(single_segment_df, lit(0)), model
    ), _parse_chained(segments, model)
    return _clean_turn_text(DataFrame.unionByName(*parsed_dfs))


def render_turns(turns: DataFrame, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Return parsed turns with their ChatML text (`rendered`) and a training flag (`trained_on`).

    Only assistant turns meeting `min_confidence` are flagged, as low-confidence turns may contain
    another speaker's text. Concatenating the rendered turns gives the full conversation. Delimiters
    inside the text are escaped with a space to prevent turn injection.
    """
    content = regexp_replace(
        coalesce("text", lit("")), r"<\|(?=im_(start|end)\|>)", "<| "
    )
    rendered = concat(lit(TURN_START), "role", lit("\n"), content, lit(f"{TURN_END}\n"))
    is_trainable = (col("role") == "assistant") & (col("confidence") >= min_confidence)
    extra_cols = rendered.alias("rendered"), is_trainable.eqNullSafe(True).alias(
        "trained_on"
    )
    return turns.select("conv_id", "turn", "role", "text", "confidence", *extra_cols)


def _select_pieces(
    df: DataFrame, id_col: str, position_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select (conv_id, position, text, *extra_cols) from rows with non-null text."""
    position = column(position_col).cast("long")
    text = column(text_col).cast("string")
    return df.where(text.isNotNull()).select(
        column(id_col).alias("conv_id"),
        position.alias("position"),
        text.alias("text"),
        *extra_cols,
    )


def _group_into_segments(pieces: DataFrame, segment: Column) -> DataFrame:
    """Group into (conv_id, segment, pieces) rows, with pieces sorted by position and text."""
    sorted_pieces = sort_array(collect_list(struct("position", "text")))
    return pieces.groupBy("conv_id", segment.alias("segment")).agg(
        sorted_pieces.alias("pieces")
    )


def _parse_single_segment(segments: DataFrame, model: TranscriptModel) -> DataFrame:
    unconstrained_df = segments.withColumns(
        {"before": lit(hmm.START_STATE), "last": lit(None).cast("int")}
    )
    turns = _decode_segments(unconstrained_df, model).select(
        "conv_id", inline("fragments")
    )
    return turns.withColumnRenamed("number", "turn")


def _parse_chained(segments: DataFrame, model: TranscriptModel) -> DataFrame:
    def summarize_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            features = (
                hmm.extract_line_features(_split_lines(pieces))[0]
                for pieces in batch["pieces"]
            )
            yield batch_to_columns(batch) | {
                "scores": [model.transfer(x).ravel() for x in features]
            }

    keys_df = segments.select(*_SEGMENT_KEYS)
    summaries = map_partitions(
        segments, summarize_segments, extend_schema(keys_df, "scores array<double>")
    )
    boundaries_df = map_groups(
        summaries,
        ["conv_id"],
        _resolve_boundary_states,
        extend_schema(keys_df, "before int, last int"),
    )
    decoded_df = staged(
        _decode_segments(
            join_null_safe(segments, staged(boundaries_df), _SEGMENT_KEYS), model
        )
    )

    running_total = F.sum("n_opened").over(
        Window.partitionBy("conv_id").orderBy("segment")
    )
    offsets_df = decoded_df.select(
        *_SEGMENT_KEYS, (running_total - col("n_opened")).alias("base")
    )
    joined_df = join_null_safe(decoded_df, offsets_df, _SEGMENT_KEYS)
    fragments_df = joined_df.select(*_SEGMENT_KEYS, "base", inline("fragments"))
    turn = (col("base") + col("number")).alias("turn")
    sorted_texts = sort_array(collect_list(struct("segment", "text")))["text"]
    text = array_join(sorted_texts, "\n").alias("text")
    confidence = F.min("confidence").alias("confidence")
    return fragments_df.groupBy("conv_id", turn, "role").agg(text, confidence)


def _resolve_boundary_states(summaries: pa.RecordBatch) -> Columns:
    summaries = summaries.sort_by("segment", null_placement="at_start")
    transfer_scores = as_matrix(summaries["scores"]).reshape(
        -1, hmm.N_STATES, hmm.N_STATES
    )
    end_states = hmm.viterbi(transfer_scores, hmm.START_STATE)
    return batch_to_columns(summaries) | {
        "before": np.append(hmm.START_STATE, end_states[:-1]),
        "last": end_states,
    }


def _decode_segments(segments: DataFrame, model: TranscriptModel) -> DataFrame:
    """Decode each segment into turn `fragments`. A continuation of a prior turn has number -1."""
    schema = extend_schema(segments.select(*_SEGMENT_KEYS), _FRAGMENTS_SCHEMA)
    return map_partitions(segments, partial(map, partial(_decode_batch, model)), schema)


def _decode_batch(model: TranscriptModel, batch: pa.RecordBatch) -> Columns:
    n_opened, fragments = [], []
    for pieces, prev_state, end_state in zip(
        batch["pieces"], batch["before"], batch["last"]
    ):
        lines = _split_lines(pieces)
        features, marker_lengths = hmm.extract_line_features(lines)
        states = model.decode(features, prev_state.as_py(), end_state.as_py())
        turn_starts = np.flatnonzero(
            (states % 3 == hmm.OPENS) & (states != hmm.START_STATE)
        ).tolist()
        for i in turn_starts:
            lines[i] = lines[i][marker_lengths[i] :]
        posteriors = model.role_chances(features, prev_state.as_py(), end_state.as_py())
        n_opened.append(len(turn_starts))
        fragments.append([])
        for turn_index, (start, end) in enumerate(
            zip([0, *turn_starts], [*turn_starts, len(lines)]), -1
        ):
            if start < end and states[start] != hmm.START_STATE:
                role = states[start] // 3
                text = "\n".join(lines[start:end])
                confidence = posteriors[start:end, role].min()
                fragments[-1].append((turn_index, hmm.ROLES[role], text, confidence))
    return batch_to_columns(batch) | {"n_opened": n_opened, "fragments": fragments}


def _split_lines(pieces: pa.ListScalar) -> list[str]:
    texts = pieces.values.field("text").to_pylist()
    return [line for text in texts for line in _LINE_BREAK.split(text)]


def _count_within_turns(turns: pa.RecordBatch) -> Columns:
    """Return each turn's `first` and `last` state, with the batch's total `counts` in row 0."""
    lines, states, lengths = [], [], []
    for text, role in zip(turns["text"].to_pylist(), turns["role"].to_pylist()):
        turn_lines = _LINE_BREAK.split(text)
        # Add a sentinel line with unknown state so transitions are not counted across rows.
        lines += [*turn_lines, ""]
        states += [*_label_line_states(turn_lines, role), -1]
        lengths.append(len(turn_lines) + 1)
    states = np.array(states)
    offsets = counts_to_offsets(lengths)
    counts = hmm.count_events(states, hmm.extract_line_features(lines)[0], before=-1)
    return batch_to_columns(turns) | {
        "first": states[offsets[:-1]],
        "last": states[offsets[1:] - 2],
        "counts": [counts.ravel(), *[None] * (len(turns) - 1)],
    }


def _label_line_states(lines: list[str], role: str | None) -> Iterator[int]:
    """Yield the HMM state of each line in a turn, or -1 if it is unknown."""
    turn_started = False
    for line in lines:
        line_type = (
            hmm.BLANK
            if not line.strip()
            else hmm.CONTINUES if turn_started else hmm.OPENS
        )
        turn_started = turn_started or line_type == hmm.OPENS
        yield (
            3 * hmm.ROLES.index(role) + line_type
            if turn_started and role in hmm.ROLES
            else -1
        )


def _clean_turn_text(turns: DataFrame) -> DataFrame:
    text = rtrim(ltrim("text", lit("\n")), lit(" \t\n"))
    stripped_text = when(
        text.endswith(TURN_END), left(text, length(text) - len(TURN_END))
    )
    return turns.withColumn("text", coalesce(stripped_text, text))
