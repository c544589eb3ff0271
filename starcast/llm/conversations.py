"""Repair chat transcripts so that user and assistant turns alternate, at minimum edit cost.

Turns are shuffled once, by conversation. Spark flags faulty turns and sorts the rows, spilling to disk as needed, and
:mod:`starcast.llm.turn_paths` streams over the sorted rows across Arrow batches. A conversation of any length therefore
needs only one page of memory, but it runs in a single task whose runtime is linear in that length.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.turn_paths import (
    EditCosts,
    ConversationRepairer,
    Turn,
    is_valid_role_transition,
)
from starcast.llm.words import CHUNK_BYTES

DEFAULT_COSTS = EditCosts()
FAULTS = ("blank", "duplicate", "truncated")
SENTENCE_ENDS = (".", "!", "?")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_ROWS_PER_BATCH = 10_000
# IDs and turn numbers pass through pandas as strings, because it would round 64-bit integers in a column with nulls.
_EDIT_SCRIPT_SCHEMA = (
    "conv_id string, step bigint, edit string, turn string, old_role string, role string, text string, "
    "fault string, cost bigint"
)
_SUMMARY_SCHEMA = (
    "conv_id string, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = DEFAULT_COSTS
) -> DataFrame:
    """Compute the minimum-cost edit script that makes each conversation valid.

    A valid conversation is either empty or a series of user/assistant exchanges after an optional system turn.
    Roles are identified by their first letter: s, u or a. A turn with any other role, or none, must be reassigned or
    deleted. Each row is flagged with the first fault that applies: ``blank`` if its text is null or only ASCII
    whitespace, ``duplicate`` if an earlier row has the same role and text (including exact duplicate rows), and
    ``truncated`` if it lacks sentence-ending punctuation. Blank and duplicate rows are always deleted.

    Rows are ordered by ``turn``, nulls first, with ties broken by role and text. Rows with a null ``conv_id`` form one
    conversation. Empty input produces no edits. Each text is held in memory in full, in a few copies.

    Args:
        turns: ``conv_id``, an integer ``turn``, ``role`` and ``text``. Other columns are ignored.

    Returns:
        One row per edit, contiguous and ordered within each conversation: ``conv_id``, the zero-based ``step``, the
        ``edit`` (K, R, D or I for keep, reassign role, delete or insert), the source row's ``turn``, ``old_role``,
        ``text`` and ``fault``, the final ``role``, and the ``cost``. Deleted rows have no role. Inserted rows have
        empty text.
    """
    turns_df = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    occurrence = F.row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    last_char = F.right(
        F.rtrim(F.coalesce("text", F.lit("")), F.lit(_WHITE_SPACE)), F.lit(1)
    )
    flagged_df = turns_df.withColumns(
        {"is_repeat": occurrence > 1, "ending": last_char}
    )
    fault_conditions = (
        F.col("ending") == "",
        F.col("is_repeat"),
        ~F.col("ending").isin(*SENTENCE_ENDS),
    )
    fault = F.coalesce(*map(F.when, fault_conditions, FAULTS)).alias("fault")

    sorted_df = flagged_df.sortWithinPartitions(
        "conv_id", "turn", "role", "text", "is_repeat"
    )
    udf_input_df = sorted_df.select(
        F.col("conv_id").cast("string"),
        F.col("turn").cast("string"),
        "role",
        "text",
        fault,
    )
    return _cast_to_match(
        turns_df,
        udf_input_df.mapInPandas(
            partial(_repair_partition, costs), _EDIT_SCRIPT_SCHEMA
        ),
        "conv_id",
        "turn",
    )


def apply_edit_script(edit_script: DataFrame) -> DataFrame:
    """Apply the edits from :func:`repair_conversations` and renumber each conversation's turns from 0."""
    turn_number = F.row_number().over(Window.partitionBy("conv_id").orderBy("step")) - 1
    return edit_script.where("edit != 'D'").select(
        "conv_id", turn_number.cast("bigint").alias("turn"), "role", "text"
    )


def summarize_repairs(edit_script: DataFrame) -> DataFrame:
    """Summarize an edit script as one row per conversation.

    The input must retain the partitioning and sort order produced by :func:`repair_conversations`.

    Returns:
        ``conv_id``; ``gaps``, the count of missing turn numbers between the minimum and maximum (0 if all are null);
        a row count per fault; ``illegal``, the count of invalid role transitions; the total ``cost``; ``audit``, the
        edit codes in order; and the SHA-256 of the repaired ``role:text`` lines, joined by newlines.
    """
    udf_input_df = edit_script.withColumns(
        {name: F.col(name).cast("string") for name in ("conv_id", "turn")}
    )
    return _cast_to_match(
        edit_script,
        udf_input_df.mapInPandas(_summarize_partition, _SUMMARY_SCHEMA),
        "conv_id",
    )


def _repair_partition(
    costs: EditCosts, frames: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    def generate_edit_rows() -> Iterator[tuple]:
        repairer = ConversationRepairer(costs)
        placeholder_turn = Turn(None, None, "", None)
        for conv_id, rows in _group_by_conversation(frames):
            for step, (edit, turn, role) in enumerate(
                repairer.edits(Turn(*row[1:]) for row in rows)
            ):
                turn_number, old_role, text, fault = turn or placeholder_turn
                yield conv_id, step, edit, turn_number, old_role, role, text, fault, costs.of(
                    edit, fault
                )

    return _rows_to_frames(generate_edit_rows())


def _summarize_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _rows_to_frames(
        (conv_id, *_summarize_edit_script(rows))
        for conv_id, rows in _group_by_conversation(frames)
    )


def _summarize_edit_script(edit_script: Iterable[tuple]) -> tuple:
    totals = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    prev_turn, prev_role, separator = None, None, ""
    for _, step, edit, turn, old_role, role, text, fault, cost in edit_script:
        if step != len(audit):
            raise ValueError(
                "The edits must be partitioned by conv_id, and sorted by conv_id and step"
            )
        audit += edit.encode()
        totals["cost"] += cost
        if edit != "I":
            totals["illegal"] += bool(totals["rows"]) and not is_valid_role_transition(
                prev_role, old_role
            )
            totals["gaps"] += max(int(turn) - int(prev_turn) - 1, 0) if prev_turn else 0
            totals.update(["rows", fault])
            prev_turn, prev_role = turn, old_role
        if edit != "D":
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
    counts = [
        min(totals[name], 2**63 - 1) for name in ("gaps", *FAULTS, "illegal", "cost")
    ]
    return *counts, audit.decode(), digest.hexdigest()


def _group_by_conversation(
    frames: Iterator[pd.DataFrame],
) -> Iterator[tuple[str | None, Iterator[tuple]]]:
    return groupby(
        (row for frame in frames for row in frame.itertuples(index=False, name=None)),
        itemgetter(0),
    )


def _rows_to_frames(rows: Iterable[tuple]) -> Iterator[pd.DataFrame]:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(len(value) for value in row if isinstance(value, str))
        if buffer_size >= CHUNK_BYTES or len(buffer) == _ROWS_PER_BATCH:
            yield pd.DataFrame(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield pd.DataFrame(buffer)


def _cast_to_match(
    reference_df: DataFrame, df: DataFrame, *column_names: str
) -> DataFrame:
    return df.withColumns(
        {
            name: F.col(name).cast(reference_df.schema[name].dataType)
            for name in column_names
        }
    )
