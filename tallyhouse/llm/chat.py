r"""Rebuild conversations from their event log and render them as training text with a loss mask.

An event has ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``. The
first three columns form the message key. A message's events are applied in ``seq`` order:

============== =========================================================
``open``       starts the message with this text
``delta``      appends a streamed chunk of text
``edit``       replaces all previous text
``regenerate`` discards the response so far and restarts with this text
``delete``     removes the message, unless it is later opened, edited or regenerated
============== =========================================================

The log is partitioned by conversation, and long conversations are split further into *parts* with
a fixed number of turns. Each part is rendered as *pieces* of bounded length, so rows fit in memory
even if messages are long or all share one turn. Concatenating the pieces in order gives the full
text. A skewed part, such as one with very many messages in one turn, is distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import extract_spans
from tallyhouse.llm.frames import whole_text
from tallyhouse.operators.keyed import with_match_flag
from tallyhouse.operators.ordering import with_running_total
from tallyhouse.runtime import materialize_as_table

OPEN, DELTA, EDIT, REGENERATE, DELETE = KINDS = (
    "open",
    "delta",
    "edit",
    "regenerate",
    "delete",
)

# Chat template for each turn: TURN_START, the role, a newline, the text and TURN_END.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_EVENT_COLUMNS = ["conv_id", "turn", "message_id", "seq", "kind", "role", "text"]
_PART_KEY = ["conv_id", "part"]
_MESSAGE_KEY = [*_PART_KEY, "turn", "message_id"]


def format_conversations(
    events: DataFrame,
    trained_role: str = "assistant",
    tie_breakers: Sequence[str] = (),
    part_turns: int = 256,
    part_events: int = 100_000,
    piece_chars: int = 1 << 20,
) -> DataFrame:
    """Apply :func:`merge_message_events` and :func:`render` with a single shuffle.

    Skewed parts, those with more than ``part_events`` events, are detected first and take a more
    expensive path that distributes them across tasks.
    """

    def merge_and_render(df: DataFrame, is_skewed: bool) -> DataFrame:
        messages = merge_message_events(df, part_turns, is_skewed)
        return render(messages, trained_role, piece_chars, tie_breakers, is_skewed)

    events_with_part = events.select(*_EVENT_COLUMNS, _part_index(part_turns))
    skewed_parts = materialize_as_table(
        events_with_part.groupBy(*_PART_KEY).count().filter(f"count > {part_events}")
    )
    if skewed_parts.isEmpty():
        return merge_and_render(events, False)
    flagged_df = with_match_flag(events_with_part, skewed_parts, _PART_KEY, "crowded")
    non_skewed_df = merge_and_render(flagged_df.filter("NOT crowded"), False)
    return non_skewed_df.unionByName(
        merge_and_render(flagged_df.filter("crowded"), True)
    )


def _part_index(part_turns: int) -> Column:
    return F.expr(f"turn div {part_turns}").alias("part")


def merge_message_events(
    events: DataFrame, part_turns: int = 256, is_skewed: bool = False
) -> DataFrame:
    """Merge events into one row per message, holding its final state.

    Returns ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``.

    Events are deduplicated, and those of unknown kind are dropped. Ties on ``seq`` are broken by
    kind, in ``KINDS`` order, then by text; a null ``seq`` sorts first. Null text is treated as
    empty. The role is the last non-null one, or empty if there is none. Null is a valid id, and a
    null turn belongs to the null part. Other columns are ignored. Each part is merged by one task,
    unless ``is_skewed`` is set, in which case events are partitioned by message.
    """
    valid_df = events.filter(F.col("kind").isin(*KINDS)).select(
        "conv_id",
        _part_index(part_turns),
        *("turn", "message_id", "seq", "kind", "role"),
        whole_text().alias("text"),
    )
    ranked_df = valid_df.distinct().withColumn(
        "rank", F.array_position(F.lit(list(KINDS)), F.col("kind"))
    )
    message_window = Window.partitionBy(*_MESSAGE_KEY).orderBy(
        "seq", "rank", "text", "role"
    )
    unbounded_window = message_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_restart = F.max(F.when(F.col("kind") != DELTA, F.col("step"))).over(
        unbounded_window
    )
    text_chunks = F.sort_array(F.collect_list(F.struct("step", "text")))["text"]
    return (
        ranked_df.repartition(*(_MESSAGE_KEY if is_skewed else _PART_KEY))
        .withColumn("step", F.row_number().over(message_window))
        .withColumns(
            {
                "restart": last_restart,
                "role": F.last("role", ignorenulls=True).over(unbounded_window),
            }
        )
        .filter("restart IS NULL OR step >= restart")
        .groupBy(*_MESSAGE_KEY, whole_text("role").alias("role"))
        .agg(
            F.array_join(text_chunks, "").alias("text"),
            F.bool_or(F.col("kind") == DELETE).alias("gone"),
        )
        .filter("NOT gone")
        .drop("gone")
    )


def render(
    messages: DataFrame,
    trained_role: str = "assistant",
    piece_chars: int = 1 << 20,
    tie_breakers: Sequence[str] = (),
    is_skewed: bool = False,
) -> DataFrame:
    """Render messages with the chat template, one row per ``conv_id``, ``part`` and ``piece``.

    Each row has ``n_turns``, the ``formatted`` text and its ``loss_spans``.

    Messages are ordered by turn, the ``tie_breakers`` columns and then id, nulls last. Each part is
    sorted by one task, unless ``is_skewed`` is set, in which case it is range-partitioned. Parts are
    split at message boundaries into pieces with increasing numbers, and a piece exceeds
    ``piece_chars`` by less than one message. Spans are half-open code point ranges relative to their
    piece, and cover only the escaped text of ``trained_role`` messages.
    """
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    body = escape(F.col("text"))
    turns = messages.select(
        *dict.fromkeys([*_MESSAGE_KEY, "role", "text", *tie_breakers])
    )
    order_by = [
        F.asc_nulls_last(name) for name in ("turn", *tie_breakers, "message_id")
    ]
    length = F.length(header) + F.length(body) + len(TURN_END)
    if is_skewed:
        turns = with_running_total(turns, [*_PART_KEY, *order_by], length, "reached")
    else:
        part_window = Window.partitionBy(*_PART_KEY).orderBy(*order_by)
        cumulative_window = part_window.rowsBetween(Window.unboundedPreceding, 0)
        turns = turns.withColumn("reached", F.sum(length).over(cumulative_window))
    turn_columns = {"header": header, "body": body, "place": F.col("reached") - length}
    turn = F.struct("place", F.concat("header", "body", F.lit(TURN_END)).alias("text"))
    start = F.col("place") + F.length("header")
    span = F.struct(start.alias("start"), (start + F.length("body")).alias("end"))
    loss_span = F.when(F.col("role") == trained_role, span)

    def to_piece_offsets(span: Column) -> Column:
        return F.struct(
            *(
                (span[bound] - F.col("origin")).alias(bound)
                for bound in ("start", "end")
            )
        )

    return (
        turns.withColumns(turn_columns)
        .groupBy(*_PART_KEY, F.expr(f"place div {piece_chars}").alias("piece"))
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(F.sort_array(F.collect_list(turn))["text"], "").alias(
                "formatted"
            ),
            F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
            F.min("place").alias("origin"),
        )
        .withColumn("loss_spans", F.transform("loss_spans", to_piece_offsets))
        .drop("origin")
    )


def escape(text: Column) -> Column:
    r"""Escape template markers by adding a backslash to every ``<|``, ``<\|``, ``<\\|``, etc."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse rendered text back into the ``role`` and ``text`` of each turn."""

    def parse_turn(raw_turn: Column) -> Column:
        role = F.substring_index(raw_turn, "\n", 1)
        length = F.length(raw_turn) - F.length(role) - 1 - len(TURN_END)
        text = unescape(F.substring(raw_turn, F.length(role) + 2, length))
        return F.struct(F.url_decode(role).alias("role"), text.alias("text"))

    turns = F.filter(
        F.split(formatted, rf"\Q{TURN_START}\E"), lambda _, index: index > 0
    )
    return F.transform(turns, parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""
    return F.transform(extract_spans(formatted, loss_spans), unescape)
