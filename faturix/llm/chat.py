r"""Format conversations as training windows that fit a token budget.

Each turn is rendered as ``### role: text</turn>`` followed by a newline. Within the text, backslashes,
the slash in ``</turn>`` and any ``#`` that follows another are backslash-escaped, so content cannot inject
or terminate a turn. Roles are percent-encoded.

Conversations are split at turn boundaries using prefix sums of token counts. Each window after the first
starts with the system turn and recent history. This repeated context is excluded from the loss mask, so
each assistant message is a training target exactly once.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faturix.llm.byte_bpe import ByteBpe
from faturix.llm.columns import sanitize_text
from faturix.llm.workers import SLICE_BYTES, prepare_workers, iter_slices

TURN_START = "### "
ROLE_END = ": "
TURN_END = "</turn>\n"
SYSTEM, ASSISTANT = "system", "assistant"

_WINDOW_SCHEMA = (
    "conv_id long, segment long, window int, text string, loss_spans array<struct<start: int, length: int>>, "
    "n_tokens long, n_repeated int"
)
_MAX_TURN_SENTINEL = (1 << 63) - 1


@dataclass(frozen=True)
class WindowBudget:
    """Window limits: ``tokens`` in total, including up to ``history_tokens`` from the last ``history_turns`` turns.

    A new window starts every ``segment_turns`` turn numbers, so very long conversations can be split across tasks.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 256

    def __post_init__(self):
        if self.tokens < 1 or not 0 <= self.history_turns < self.segment_turns:
            raise ValueError(
                f"{self} needs room for tokens, and a history shorter than a segment"
            )


class _Turn(NamedTuple):
    conv_id: int | None
    segment: int
    borrowed: bool
    role: str
    rendered: str
    tokens: int


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\|(?<=#)#|(?<=<)/(?=turn>)", r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def _select_context_turns(
    system_turns: list[_Turn],
    recent_turns: Sequence[_Turn],
    first_turn: _Turn,
    budget: WindowBudget,
) -> list[_Turn]:
    """Return the system turn plus as many ``recent_turns`` as fit in the budget alongside ``first_turn``."""
    history_budget = min(
        budget.history_tokens,
        budget.tokens - sum(turn.tokens for turn in [*system_turns, first_turn]),
    )
    history = list(recent_turns)
    while history and sum(turn.tokens for turn in history) > history_budget:
        del history[0]
    return system_turns + history


def _split_into_windows(
    turns: Iterable[_Turn], budget: WindowBudget
) -> Iterator[tuple[list[_Turn], list[_Turn]]]:
    """Yield the context turns and new turns of each window in a segment, keeping one window in memory at a time."""
    system_turns = []
    recent_turns = deque(maxlen=budget.history_turns)
    context, new_turns = [], []
    prefix_sum = limit = 0
    for turn in turns:
        if not turn.borrowed:
            if new_turns and prefix_sum + turn.tokens > limit:
                yield context, new_turns
                new_turns = []
            if not new_turns:
                context = _select_context_turns(
                    system_turns, recent_turns, turn, budget
                )
                limit = (
                    prefix_sum
                    + budget.tokens
                    - sum(context_turn.tokens for context_turn in context)
                )
            new_turns.append(turn)
            prefix_sum += turn.tokens
        if turn.role != SYSTEM:
            recent_turns.append(turn)
        elif not system_turns:
            system_turns.append(turn)
    if new_turns:
        yield context, new_turns


def _render_window(
    window_index: int, context: list[_Turn], new_turns: list[_Turn]
) -> dict:
    offset = sum(len(turn.rendered) for turn in context)
    loss_spans = []
    header_len = len(TURN_START + ASSISTANT + ROLE_END)
    for turn in new_turns:
        if turn.role == ASSISTANT:
            loss_spans.append(
                {
                    "start": offset + header_len,
                    "length": len(turn.rendered) - header_len - len(TURN_END),
                }
            )
        offset += len(turn.rendered)
    return {
        "conv_id": new_turns[0].conv_id,
        "segment": new_turns[0].segment,
        "window": window_index,
        "text": "".join(turn.rendered for turn in context + new_turns),
        "loss_spans": loss_spans,
        "n_tokens": sum(turn.tokens for turn in context + new_turns),
        "n_repeated": len(context),
    }


def _iter_turns_with_token_counts(
    batches: Iterable[pa.RecordBatch], tokenizer: ByteBpe
) -> Iterator[_Turn]:
    for batch in batches:
        token_counts = [
            n
            for texts in iter_slices(batch["rendered"])
            for n in tokenizer.vocabulary().count(texts).tolist()
        ]
        yield from map(
            _Turn, *(column.to_pylist() for column in batch.columns), token_counts
        )


def _with_context_turns(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Replicate into each segment the earlier turns that its windows may use as context."""
    is_recent = (
        F.pmod("turn", F.lit(budget.segment_turns))
        >= budget.segment_turns - budget.history_turns
    )
    replica_flags = F.when(
        is_recent & (F.col("role") != SYSTEM), F.lit([False, True])
    ).otherwise(F.lit([False]))
    turns_with_history = turns.withColumn(
        "borrowed", F.explode(replica_flags)
    ).withColumn("segment", F.col("segment") + F.col("borrowed").cast("long"))
    first_turn = F.min(F.struct("segment", "turn", "role", "text")).alias("first")
    system_turns = (
        turns.where(F.col("role") == SYSTEM)
        .groupBy(F.col("conv_id").alias("owner"))
        .agg(first_turn)
    )
    segments = turns.select("conv_id", "segment").distinct()
    later_segments = segments.join(
        system_turns, F.expr("conv_id <=> owner AND segment > first.segment")
    )
    return turns_with_history.unionByName(
        later_segments.selectExpr(
            "conv_id",
            "segment",
            "first.turn",
            "first.role",
            "first.text",
            "true AS borrowed",
        )
    )


def format_conversations(
    turns: DataFrame, tokenizer: ByteBpe, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Build training windows from a DataFrame with columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns the sort keys ``conv_id``, ``segment`` and ``window``; ``text``; ``loss_spans``, the assistant
    messages to train on, as zero-based code point spans; ``n_tokens``; and ``n_repeated``, the number of leading
    turns repeated from an earlier window. The system turn is the conversation's first turn with that role.

    Turns are never truncated: if a turn plus the system turn exceeds the budget, so does its window's ``n_tokens``.
    Null roles and texts become empty strings. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Empty input yields no windows.
    """
    prepare_workers(turns.sparkSession)
    schema = StructType.fromDDL(_WINDOW_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def build_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_chars = [], 0
        for _, segment in groupby(
            _iter_turns_with_token_counts(batches, tokenizer),
            attrgetter("conv_id", "segment"),
        ):
            for window_index, (context, new_turns) in enumerate(
                _split_into_windows(segment, budget)
            ):
                buffer.append(_render_window(window_index, context, new_turns))
                buffered_chars += len(buffer[-1]["text"])
                if buffered_chars >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    segmented_turns = turns.select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN_SENTINEL)).alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    ).withColumn(
        "segment",
        F.expr(
            f"turn DIV {budget.segment_turns} - int(turn % {budget.segment_turns} < 0)"
        ),
    )
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit(ROLE_END))
    rendered = F.concat(header, escape(F.col("text")), F.lit(TURN_END))
    return (
        _with_context_turns(segmented_turns, budget)
        .repartition("conv_id", "segment")
        .sortWithinPartitions("conv_id", "segment", "turn", "role", "text")
        .select("conv_id", "segment", "borrowed", "role", rendered.alias("rendered"))
        .mapInArrow(build_windows, schema)
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text, adding its new ``turns`` (role and text) and the ``targets`` in its loss spans."""

    def parse_turn(rendered: Column) -> Column:
        colon_pos = F.instr(rendered, ROLE_END)
        role = F.substr(
            rendered, F.lit(len(TURN_START) + 1), colon_pos - len(TURN_START) - 1
        )
        text = F.substr(rendered, colon_pos + len(ROLE_END))
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    new_turns = F.filter(
        F.split("text", TURN_END),
        lambda turn, index: (index >= F.col("n_repeated")) & (turn != ""),
    )
    targets = F.transform(
        "loss_spans",
        lambda span: unescape(F.substr("text", span["start"] + 1, span["length"])),
    )
    return windows.withColumns(
        {"turns": F.transform(new_turns, parse_turn), "targets": targets}
    )
