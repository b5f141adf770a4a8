"""Rebuild chat transcripts for training from event logs, using only DataFrame functions.

A log has the columns ``conv_id``, ``seq`` (the event's sequence number within its conversation), ``message_id``,
``kind``, ``role`` and ``text``. The event kinds are:

- ``message`` creates a message with its initial text;
- ``delta`` appends a streamed fragment;
- ``edit`` replaces the text;
- ``regenerate`` discards the text and restarts from the event's text, which deltas may extend;
- ``delete`` removes the message until it is created, edited or regenerated again.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    first,
    floor,
    length,
    lit,
    named_struct,
    replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

RESET_EVENT_KINDS = ("message", "edit", "regenerate", "delete")
_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``body``, text, ``closing`` and a newline.

    In roles and texts, the backslash and the three markers are escaped as ``\\0`` to ``\\3``, so a marker in a
    transcript is always a delimiter and every text round-trips exactly.
    """

    opening: str = "<turn>"
    body: str = "<text>"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        markers = {self.opening, self.body, self.closing}
        if len(markers) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in markers
        ):
            raise ValueError(
                "The markers must be three different tags, such as <|turn|>, without a backslash."
            )

    def _codes(self) -> list[tuple[Column, Column]]:
        special_tokens = (_ESCAPE, self.opening, self.body, self.closing)
        return [
            (lit(token), lit(f"{_ESCAPE}{digit}"))
            for digit, token in enumerate(special_tokens)
        ]

    def escape(self, text: Column) -> Column:
        for token, escape_code in self._codes():
            text = replace(text, token, escape_code)
        return text

    def unescape(self, text: Column) -> Column:
        for token, escape_code in reversed(self._codes()):
            text = replace(text, escape_code, token)
        return text

    def read_turns(self, transcript: Column) -> Column:
        """Parse a transcript into an array of unescaped (role, text) structs."""

        def parse_turn(rendered: Column) -> Column:
            role = substring_index(
                substring_index(rendered, self.body, 1), self.opening, -1
            )
            text = substring_index(rendered, self.body, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            F.filter(
                split(transcript, rf"\Q{self.closing}\E\n"), lambda turn: turn != ""
            ),
            parse_turn,
        )

    def read_loss_texts(self, transcript: Column, spans: Column) -> Column:
        """Extract the unescaped text of each loss span in a transcript."""
        return transform(
            spans,
            lambda span: self.unescape(
                transcript.substr(span["start"] + 1, span["length"])
            ),
        )


def replay_events(events: DataFrame) -> DataFrame:
    """Replay the log and return the final state of each message: (conv_id, message_id, opened_at, role, text).

    ``opened_at`` is the ``seq`` of the message's first event, and ``role`` is its first non-null role, or empty.
    Null text is treated as empty, and events of a null or unknown kind are ignored. Events are deduplicated on all
    six columns. Null IDs are treated as regular keys. Events with a null ``seq`` sort last; ties are broken by
    putting deltas last, then by kind and text. Other columns are ignored.

    The log is partitioned by message, so even a very large conversation is spread across many tasks.
    """
    valid_events = events.filter(col("kind").isin("delta", *RESET_EVENT_KINDS))
    event_log = valid_events.select(
        "conv_id",
        "message_id",
        "seq",
        "kind",
        "role",
        coalesce("text", lit("")).alias("text"),
    )
    sort_keys = [asc_nulls_last("seq"), col("kind") == "delta", "kind", "text", "role"]
    message_window = Window.partitionBy("conv_id", "message_id").orderBy(*sort_keys)
    running_window = message_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = message_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reset_count = count_if(col("kind") != "delta")
    replayed = (
        event_log.repartition("conv_id", "message_id")
        .distinct()
        .withColumns(
            {
                "step": row_number().over(message_window),
                "is_final": reset_count.over(running_window)
                == reset_count.over(full_window),
                "opened_at": F.min("seq").over(full_window),
                "first_role": first("role", ignorenulls=True).over(full_window),
            }
        )
    )
    final_events = replayed.filter("is_final").groupBy(
        "conv_id", "message_id", "opened_at", "first_role"
    )
    is_deleted = bool_or(col("kind") == "delete")
    messages = final_events.agg(
        _concat_ordered("text", "step").alias("text"), is_deleted.alias("deleted")
    )
    role = coalesce("first_role", lit("")).alias("role")
    return messages.filter(~col("deleted")).select(
        "conv_id", "message_id", "opened_at", role, "text"
    )


def render_messages(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    loss_roles: tuple[str, ...] = ("assistant",),
    part_events: int = 8192,
) -> DataFrame:
    """Render the output of ``replay_events`` as (conv_id, part, transcript, loss_spans).

    ``loss_spans`` holds the (zero-based start, length), in code points, of each escaped text from ``loss_roles``.
    Turns are ordered by ``opened_at``, then ``message_id``. A conversation's transcript is its parts concatenated in
    order, nulls last. A part holds the messages created within one range of ``part_events`` sequence numbers,
    so most conversations have a single part, and no row or task has to hold an unbounded conversation.
    """
    turns = messages.select(
        "conv_id",
        floor(col("opened_at").cast("double") / part_events).alias("part"),
        "opened_at",
        "message_id",
        col("role").isin(*loss_roles).alias("learned"),
        concat(
            lit(template.opening), template.escape(col("role")), lit(template.body)
        ).alias("head"),
        template.escape(col("text")).alias("body"),
    )
    suffix = template.closing + "\n"
    part_window = Window.partitionBy("conv_id", "part").orderBy(
        "opened_at", asc_nulls_last("message_id")
    )
    running_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end_offset = F.sum(length("head") + length("body") + len(suffix)).over(
        running_window
    )
    with_offsets = turns.withColumn(
        "start", (end_offset - len(suffix) - length("body")).cast("int")
    )
    loss_span = when(col("learned"), struct("start", length("body").alias("length")))
    return with_offsets.groupBy("conv_id", "part").agg(
        _concat_ordered(concat("head", "body", lit(suffix)), "start").alias(
            "transcript"
        ),
        sort_array(collect_list(loss_span)).alias("loss_spans"),
    )


def format_chats(
    events: DataFrame, template: ChatTemplate = ChatTemplate(), **options: object
) -> DataFrame:
    """Apply ``replay_events`` followed by ``render_messages``. An empty log produces no rows."""
    return render_messages(replay_events(events), template, **options)


def audit_transcripts(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse rendered transcripts and compute per-conversation counts and checksums to reconcile with the source.

    ``turns_sha256`` covers role, newline, text and newline for every turn, and ``loss_sha256`` covers all text in
    the loss spans. Parts are parsed separately, but SHA-256 digests cannot be combined across parts, so this audit,
    unlike rendering, requires each conversation's text to fit in a single value.
    """
    transcript = col("transcript")
    parsed = parts.withColumn("turns", template.read_turns(transcript))
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    part_summaries = parsed.select(
        "conv_id",
        struct(col("part").isNull(), "part").alias("order"),
        size("turns").alias("n_turns"),
        array_join(lines, "").alias("turns"),
        array_join(template.read_loss_texts(transcript, col("loss_spans")), "").alias(
            "loss"
        ),
        length(transcript).alias("formatted_chars"),
    )
    return part_summaries.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        sha2(_concat_ordered("turns", "order"), 256).alias("turns_sha256"),
        F.sum(length("loss")).alias("loss_chars"),
        sha2(_concat_ordered("loss", "order"), 256).alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )


def _concat_ordered(text: Column | str, order_by: str) -> Column:
    """Return an aggregate expression that concatenates a group's texts, sorted by ``order_by``."""
    entry = named_struct(lit("order"), order_by, lit("text"), text)
    return array_join(sort_array(collect_list(entry))["text"], "")
