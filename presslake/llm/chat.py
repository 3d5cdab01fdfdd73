"""Chat formatting from an event log, using only built-in Spark functions.

An event is (conv_id, turn, seq, kind, role, text). The events of a turn are applied in `seq` order:

    message     starts a message with its role and initial text
    delta       appends streamed text to it
    edit        replaces its text
    regenerate  discards its text and starts again, with deltas to follow
    delete      removes it, unless a later edit or regeneration restores it

The log is partitioned by conversation, and long conversations are split into parts of consecutive turns,
so no task or row has to hold more than one part. Message resolution and rendering share that single shuffle.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    flatten,
    floor,
    lag,
    length,
    lit,
    max_by,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from presslake.errors import InvalidInputError
from presslake.operators.sizing import materialise_and_broadcast_if_small

TURNS_PER_PART = 256
PART_KEY = ["conv_id", "part", "is_whole"]
REPLACING_KINDS = ("message", "edit", "regenerate", "delete")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `turn_start` role `role_end` text `turn_end`.

    Escaping doubles each backslash and inserts one after the first character of each control string,
    including the `reserved` ones. This prevents message text from injecting a turn. Unescaping
    removes the leading backslash of each escape sequence.
    """

    turn_start: str = "<s>"
    role_end: str = "[/ROLE]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        leading_chars = {control[:1] for control in self.controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or leading_chars & set(control[1:])
            for control in self.controls
        ):
            raise InvalidInputError(
                "Control strings need two characters, no backslash, and no leading one inside."
            )
        if any(
            control != other and control.startswith(other)
            for control in self.controls
            for other in self.controls
        ):
            raise InvalidInputError("No control string may begin with another.")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        control_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *control_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def turns(self, formatted: Column) -> Column:
        """Parse formatted text into one (role, text) struct per turn."""

        def parse_turn(turn: Column) -> Column:
            fields = split(
                substr(turn, lit(len(self.turn_start) + 1)), re.escape(self.role_end)
            )
            return struct(
                self.unescape(fields[0]).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def trained_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of each loss mask span."""
        return transform(
            loss_spans,
            lambda span: self.unescape(
                formatted.substr(span.start + 1, span.end - span.start)
            ),
        )


def messages_to_events(messages: DataFrame) -> DataFrame:
    """Convert complete messages (conv_id, turn, role, text) to an event log with one `message` event per row."""
    literal_columns = lit(None).cast("long").alias("seq"), lit("message").alias("kind")
    return messages.select("conv_id", "turn", *literal_columns, "role", "text")


def resolve_final_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay an event log into its final messages: (conv_id, part, is_whole, turn, message, role, text).

    `message` numbers the messages within a turn. Identical events with the same `seq` are
    deduplicated. Events with a null `seq` sort last and are all kept, and ties are broken by kind,
    role and text. Null text and role become empty strings, a null kind defaults to `message`, and
    unknown kinds are dropped. Rows with a null conv_id form one conversation. Extra columns are ignored.
    """
    kind = coalesce("kind", lit("message"))
    event_log = events.select(
        "conv_id",
        "turn",
        "seq",
        kind.alias("kind"),
        "role",
        coalesce("text", lit("")).alias("text"),
    )
    event_log = event_log.filter(col("kind").isin("delta", *REPLACING_KINDS))
    event_log = _with_parts(event_log, turns_per_part).repartition(*PART_KEY)

    turn_key = [*PART_KEY, "turn"]
    sort_order = [
        asc_nulls_last("seq"),
        col("kind") != "message",
        desc("kind"),
        "role",
        "text",
    ]
    turn_window = Window.partitionBy(*turn_key).orderBy(*sort_order)
    event = struct("seq", "kind", "role", "text")
    event_log = event_log.withColumn(
        "again", col("seq").isNotNull() & event.eqNullSafe(lag(event).over(turn_window))
    )
    message_number = count_if(col("kind") == "message").over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    event_log = event_log.filter(~col("again")).withColumns(
        {"step": row_number().over(turn_window), "message": message_number}
    )

    message_window = Window.partitionBy(*turn_key, "message")
    event_log = event_log.withColumns(
        {
            "last_replacement": F.max(
                when(col("kind") != "delta", col("step")).otherwise(0)
            ).over(message_window),
            "role": max_by("role", when(col("role").isNotNull(), col("step"))).over(
                message_window
            ),
        }
    )
    effective_events = event_log.filter(col("step") >= col("last_replacement"))
    messages = effective_events.groupBy(
        *turn_key, "message", coalesce("role", lit("")).alias("role")
    ).agg(
        array_join(sort_array(collect_list(struct("step", "text"))).text, "").alias(
            "text"
        ),
        bool_or(col("kind") == "delete").alias("deleted"),
    )
    return messages.filter(~col("deleted")).drop("deleted")


def apply_chat_template(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render messages as one row per conversation part: (conv_id, part, is_whole, formatted, loss_spans).

    Concatenating the parts in order gives the full conversation; `is_whole` flags single-part conversations.
    `loss_spans` are the [start, end) code point ranges of `formatted` that hold the text of the trained roles.
    """
    header = concat(
        lit(template.turn_start), template.escape(col("role")), lit(template.role_end)
    )
    turns = messages.withColumns({"head": header, "text": template.escape(col("text"))})

    part_window = Window.partitionBy(*PART_KEY).orderBy(
        asc_nulls_last("turn"), "message"
    )
    turn_length = length("head") + length("text") + len(template.turn_end)
    turns = turns.withColumn(
        "end", F.sum(turn_length).over(part_window) - len(template.turn_end)
    )
    turn_struct = struct(
        "end",
        (col("end") - length("text")).alias("start"),
        col("role").isin(*template.trained_roles).alias("trained"),
        concat("head", "text", lit(template.turn_end)).alias("written"),
    )
    parts = turns.groupBy(*PART_KEY).agg(
        sort_array(collect_list(turn_struct)).alias("turns")
    )
    trained_turns = F.filter("turns", lambda turn: turn.trained)
    spans = transform(
        trained_turns,
        lambda turn: struct(turn.start.alias("start"), turn.end.alias("end")),
    )
    return parts.select(
        *PART_KEY,
        array_join("turns.written", "").alias("formatted"),
        spans.alias("loss_spans"),
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Resolve an event log into its final messages and render them.

    See `resolve_final_messages` for edge cases and `apply_chat_template` for the output schema.
    """
    return apply_chat_template(resolve_final_messages(events, turns_per_part), template)


def compute_chat_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute audit counts and checksums per conversation, using only its formatted parts and loss masks.

    `turns_sha256` hashes role, newline, text, newline for each turn, and `loss_sha256` hashes the
    concatenated text of the loss spans. SHA-256 digests cannot be merged, so unlike formatting,
    this collects all parts of a long conversation into one row.
    """
    turns = template.turns(col("formatted"))
    lines = transform(
        turns, lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    trained_text = array_join(
        template.trained_texts(col("formatted"), col("loss_spans")), ""
    )
    parsed_part = struct("part", lines.alias("lines"), trained_text.alias("trained"))
    part_length = length("formatted")
    single_part = formatted.filter("is_whole").select(
        "conv_id", array(parsed_part), part_length
    )
    multi_part = (
        formatted.filter("NOT is_whole")
        .groupBy("conv_id")
        .agg(sort_array(collect_list(parsed_part)), F.sum(part_length))
    )
    chats = single_part.union(multi_part).toDF("conv_id", "parts", "formatted_chars")
    chats = chats.withColumns(
        {"lines": flatten("parts.lines"), "trained": array_join("parts.trained", "")}
    )
    return chats.select(
        "conv_id",
        size("lines").cast("long").alias("n_turns"),
        sha2(array_join("lines", ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _with_parts(events: DataFrame, turns_per_part: int) -> DataFrame:
    """Add `part` (null turns go in the last part) and `is_whole` (true for single-part conversations)."""
    events = events.withColumn(
        "part", coalesce(floor(col("turn") / turns_per_part), lit(2**63 - 1))
    )
    chats = events.groupBy(col("conv_id").alias("long_id")).agg(
        (F.min("part") == F.max("part")).alias("is_whole")
    )
    multi_part = materialise_and_broadcast_if_small(chats.filter("NOT is_whole"))
    joined = events.join(multi_part, col("conv_id").eqNullSafe(col("long_id")), "left")
    return joined.drop("long_id").fillna(True, ["is_whole"])
