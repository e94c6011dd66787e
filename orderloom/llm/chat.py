"""Convert a chat event log to training text with a loss mask, using native Spark expressions.

The log has one row per event:

- ``conv_id``, ``turn`` and ``message_id`` identify a message. Messages are ordered by the last two.
- ``seq`` orders the events within a message.
- ``kind`` is ``message`` (starts a message), ``delta`` (appends text), ``edit`` (replaces the
  text), ``regenerate`` (restarts the message) or ``delete``.
- ``role`` and ``text`` are both nullable.

Conversations are processed and rendered in parts of ``TURNS_PER_PART`` turn numbers, so long ones
are distributed across the cluster. Concatenating the parts in order gives the full conversation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Event types that discard a message's earlier text.
RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")
TURNS_PER_PART = 64

_PART_KEYS = ("conv_id", "part")
_MESSAGE_KEYS = (*_PART_KEYS, "turn", "message_id")
# Sentinel part number for messages with a null turn.
_LAST_PART = 2**63 - 1


def escape(text: Column) -> Column:
    """Escape control tokens with a backslash after ``<``, doubling any backslash already there."""
    doubled = F.replace(text, F.lit("<\\"), F.lit("<\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def reconstruct_messages(events: DataFrame) -> DataFrame:
    """Replay events into ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``.

    A message's text is that of its last reset event plus later deltas, or just the deltas if there
    is no reset. It takes the last non-null role, and is dropped if the last reset is a deletion.

    A message's events are deduplicated by ``seq``, keeping the first by kind, text and role. A null
    ``seq`` sorts first. Null texts and roles become empty strings, and a null id or turn is treated
    as a regular key value. Unknown event kinds and extra columns are ignored.
    """
    valid_events = events.where(
        F.col("kind").isin("delta", *RESET_EVENT_TYPES)
    ).withColumn("part", _part())
    event_log = valid_events.select(*_MESSAGE_KEYS, "seq", "kind", "role", "text")

    event_window = Window.partitionBy(*_MESSAGE_KEYS).orderBy(
        "seq", "kind", "text", "role"
    )
    full_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_duplicate = (F.col("step") > 1) & F.col("seq").eqNullSafe(F.col("previous"))
    numbered = event_log.repartition(*_PART_KEYS).withColumns(
        {
            "step": F.row_number().over(event_window),
            "previous": F.lag("seq").over(event_window),
        }
    )
    deduplicated = numbered.where(~is_duplicate).withColumns(
        {
            "last_reset": F.max(F.when(F.col("kind") != "delta", F.col("step"))).over(
                full_window
            ),
            "last_role": F.last("role", ignorenulls=True).over(full_window),
        }
    )
    # Drop superseded events before collect_list so that only the final text is held in memory.
    current_events = deduplicated.where(
        F.col("step") >= F.coalesce("last_reset", F.lit(0))
    )
    fragments = F.sort_array(F.collect_list(F.struct("step", "text")))["text"]
    messages = current_events.groupBy(*_MESSAGE_KEYS).agg(
        F.coalesce(F.max("last_role"), F.lit("")).alias("role"),
        F.array_join(fragments, "").alias("text"),
        F.bool_or(F.col("kind") == "delete").alias("deleted"),
    )
    return messages.where(~F.col("deleted")).drop("deleted")


def render_chatml(messages: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Render final messages as ChatML ``text`` and ``loss_spans`` per ``conv_id`` and ``part``.

    A turn is ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Texts are
    escaped and roles percent-encoded, so neither can inject a turn. Each ``loss_role`` message gets
    a span with the zero-based ``start`` and the ``length`` of its text, in code points.
    """
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    turns = messages.withColumns({"head": header, "body": escape(F.col("text"))})
    turn_window = Window.partitionBy(*_PART_KEYS).orderBy("turn", "message_id")
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    length_after_header = F.length("body") + len(TURN_END)
    start = (
        F.sum(F.length("head") + length_after_header).over(running_window)
        - length_after_header
    )

    rendered_turn = F.concat("head", "body", F.lit(TURN_END)).alias("marked_up")
    sorted_turns = F.sort_array(F.collect_list(F.struct("start", rendered_turn)))[
        "marked_up"
    ]
    span = F.when(
        F.col("role") == loss_role, F.struct("start", F.length("body").alias("length"))
    )
    return (
        turns.withColumn("start", start.cast("int"))
        .groupBy(*_PART_KEYS)
        .agg(
            F.array_join(sorted_turns, "").alias("text"),
            F.sort_array(F.collect_list(span)).alias("loss_spans"),
        )
    )


def format_conversations(events: DataFrame) -> DataFrame:
    """Render an event log as ChatML, omitting conversations with no remaining messages."""
    return render_chatml(reconstruct_messages(events))


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to an event log.

    Every row becomes a message, including duplicates. Rows within a turn are ordered by role, then
    text, and rows with a null turn come last. The output is partitioned as ``reconstruct_messages``
    requires, so the texts are shuffled only once.
    """
    partitioned = turns.select("conv_id", "turn", "role", "text").repartition(
        "conv_id", _part()
    )
    tiebreak_window = Window.partitionBy(*_PART_KEYS, "turn").orderBy("role", "text")
    return partitioned.withColumn("part", _part()).select(
        *("conv_id", "turn", F.row_number().over(tiebreak_window).alias("message_id")),
        *(F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text"),
    )


def parse_turns(text: Column) -> Column:
    """Parse ChatML text into an array with the ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        body = turn.substr(
            F.length(role) + 2, F.length(turn) - F.length(role) - 1 - len(TURN_END)
        )
        return F.struct(F.url_decode(role).alias("role"), unescape(body).alias("text"))

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def extract_loss_text(text: Column, spans: Column) -> Column:
    """Extract, unescape and concatenate the text covered by the loss mask."""
    fragments = F.transform(
        spans, lambda s: unescape(text.substr(s["start"] + 1, s["length"]))
    )
    return F.array_join(fragments, "")


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse formatted parts and compute counts and SHA-256 digests for each conversation.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    covers the text in the loss mask. SHA-256 cannot be combined from partial results, so unlike
    formatting, this check requires each conversation to fit in a single value.
    """
    turns = parse_turns(F.col("text"))
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    parsed = formatted.withColumn("turns", turns).select(
        *(
            *_PART_KEYS,
            F.size("turns").alias("n_turns"),
            F.length("text").alias("n_chars"),
        ),
        F.array_join(lines, "").alias("lines"),
        extract_loss_text(F.col("text"), F.col("loss_spans")).alias("loss"),
    )
    parts = F.sort_array(F.collect_list(F.struct("part", "lines", "loss")))
    return parsed.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sha2(F.array_join(parts["lines"], ""), 256).alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        F.sha2(F.array_join(parts["loss"], ""), 256).alias("loss_sha256"),
        F.sum("n_chars").alias("formatted_chars"),
    )


def _part() -> Column:
    return F.coalesce(F.expr(f"turn DIV {TURNS_PER_PART}"), F.lit(_LAST_PART))
