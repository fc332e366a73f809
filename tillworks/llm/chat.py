"""Rebuild conversations from their event logs and render them as training text, in Spark SQL.

Each event has a ``conv_id``; the ``turn`` and ``message_id`` of the message it belongs to; an
integer ``seq`` that orders that message's events; a ``role`` and a ``text``; and one of the
following ``kind`` values:

- ``message`` creates the message with its initial text;
- ``delta`` appends a streamed chunk;
- ``edit`` replaces the text;
- ``regenerate`` discards the response so far and restarts from its own text, usually empty.

Messages are rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Every ``<|`` in a role or text is
escaped with a backslash between its two characters, so content cannot inject a fake turn.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.columns import bind_once, null_to_empty, cumulative_sums
from tillworks.llm.joins import broadcast_if_small
from tillworks.operators.lookup import lookup
from tillworks.sources.workspace import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Placeholder for a line feed inside a role, where a literal one would terminate the role.
ROLE_LINE_FEED = "<|lf|>"
TRAINED_ROLE = "assistant"
EVENT_KINDS = ("message", "delta", "edit", "regenerate")
PART_BYTES = 2**18
# Estimated size of an event or message, excluding its role and text.
OVERHEAD_BYTES = 32
# In large conversations, deltas are pre-aggregated in runs of this many sequence numbers.
DELTAS_PER_RUN = 1024

_MESSAGE_KEY = ["conv_id", "turn", "message_id"]


def format_chats(events: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Aggregate events into final messages and render each conversation.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``: the ``start`` and exclusive ``end`` of
    each assistant text, as zero-based code point offsets. A conversation has one row (``part``) for
    the messages that start in each ``part_bytes`` range, so a very large one cannot overload a
    task, however its turns are numbered. ``n_parts`` is the number of parts, and concatenating them
    in ``part`` order gives the full conversation.

    Duplicate events are removed, and events with the same ``seq`` are ordered by content. Null
    turns sort last; messages within a turn are ordered by role and text. A message takes its latest
    non-null role. Null roles and texts become empty strings, and a null ``conv_id`` is treated as
    its own conversation. Events of unknown kind and all other columns are ignored.
    """
    turn = F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1))
    event = _event_struct(
        F.col("seq"), F.col("kind") == "delta", null_to_empty("text"), F.col("role")
    )
    events = events.filter(F.col("kind").isin(*EVENT_KINDS))
    events = events.select(
        "conv_id", turn.alias("turn"), "message_id", event.alias("event")
    )
    conv_sizes = events.groupBy("conv_id").agg(
        F.sum(_weight(F.col("event"))).alias("n_bytes")
    )
    large_ids = broadcast_if_small(
        conv_sizes.filter(F.col("n_bytes") > part_bytes).select("conv_id")
    )

    small_messages = _aggregate_messages(
        lookup(events, large_ids, ["conv_id"], "left_anti").repartition("conv_id")
    )
    small_parts = _render_messages(small_messages, "conv_id")
    small_parts = small_parts.selectExpr(
        "conv_id", "0L AS part", "1L AS n_parts", "rendered.*"
    )
    if large_ids.isEmpty():
        return small_parts
    large_messages = _aggregate_messages(
        _compact_events(
            materialize(lookup(events, large_ids, ["conv_id"], "left_semi"))
        )
    )
    large_parts = materialize(
        _render_messages(_assign_parts(large_messages, part_bytes), "conv_id", "part")
    )
    part_counts = large_parts.groupBy("conv_id").agg(F.count("*").alias("n_parts"))
    large_parts = lookup(large_parts, part_counts, ["conv_id"])
    return small_parts.union(
        large_parts.select("conv_id", "part", "n_parts", "rendered.*")
    )


def messages_to_events(messages: DataFrame) -> DataFrame:
    """Convert each final message (``conv_id``, ``turn``, ``role``, ``text``) to a single event."""
    # The ID only needs to be unique, so non-deterministic assignment is fine.
    return messages.withColumns(
        {
            "message_id": F.monotonically_increasing_id(),
            "seq": F.lit(0),
            "kind": F.lit("message"),
        }
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a rendered conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role, text = (F.split(turn, "\n", 2)[i] for i in (0, 1))
        role = F.replace(role, F.lit(ROLE_LINE_FEED), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    pattern = rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E"
    return F.transform(F.regexp_extract_all(formatted, F.lit(pattern)), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return all text under the loss mask, unescaped and concatenated without a separator."""

    def extract_span(encoded: Column, span: Column) -> Column:
        # Include one extra leading character, because the decoder would strip a leading BOM.
        span_bytes = F.substring(
            encoded, 4 * span["start"] + 1, 4 * (span["end"] - span["start"] + 1)
        )
        return unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

    # UTF-32 is fixed-width, so a span can be sliced without scanning the preceding text.
    encoded = F.encode(F.concat(F.lit(" "), formatted), "UTF-32")
    return F.array_join(
        bind_once(encoded, lambda x: F.transform(loss_spans, partial(extract_span, x))),
        "",
    )


def escape(text: Column) -> Column:
    """Insert a backslash wherever ``<`` is followed by zero or more backslashes and ``|``."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Remove the backslashes added by ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _event_struct(seq: Column, is_delta: Column, text: Column, role: Column) -> Column:
    fields = {
        "seq": seq,
        "appends": is_delta,
        "text": text,
        "role": role.cast("string"),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _weight(record: Column) -> Column:
    return (
        F.octet_length(F.concat_ws("", record["role"], record["text"])) + OVERHEAD_BYTES
    )


def _aggregate_messages(events: DataFrame) -> DataFrame:
    message = bind_once(F.sort_array(F.collect_set("event")), _fold_events)
    return events.groupBy(_MESSAGE_KEY).agg(message.alias("message"))


def _render_messages(messages: DataFrame, *group_cols: str) -> DataFrame:
    sorted_messages = F.sort_array(
        F.collect_list(F.struct("turn", "message.role", "message.text"))
    )
    rendered = bind_once(F.transform(sorted_messages, _escape_message), _render_turns)
    return messages.groupBy(*group_cols).agg(rendered.alias("rendered"))


def _compact_events(events: DataFrame) -> DataFrame:
    """Drop superseded events and merge deltas into runs, leaving the final messages unchanged."""
    is_delta = F.col("event.appends")
    event = F.col("event")
    latest_events = events.groupBy(_MESSAGE_KEY).agg(
        F.max(F.when(~is_delta, event)).alias("reset"),
        F.max(F.when(event["role"].isNotNull(), event)).alias("naming"),
    )
    reset_seqs = latest_events.select(
        *_MESSAGE_KEY, F.struct("reset.seq").alias("since")
    )
    deltas = lookup(events.filter(is_delta), reset_seqs, _MESSAGE_KEY)
    run_text = F.array_join(F.sort_array(F.collect_set(event))["text"], "")
    runs = (
        deltas.filter(F.struct("event.seq") >= F.col("since"))
        .groupBy(*_MESSAGE_KEY, F.expr(f"event.seq DIV {DELTAS_PER_RUN} AS run"))
        .agg(
            _event_struct(F.min("event.seq"), F.lit(True), run_text, F.lit(None)).alias(
                "event"
            )
        )
    )
    role_event = F.col("naming")
    role_only = _event_struct(
        role_event["seq"], role_event["appends"], F.lit(""), role_event["role"]
    )
    reset_and_role = F.array_compact(
        F.array("reset", F.when(role_event.isNotNull(), role_only))
    )
    return runs.drop("run").union(
        latest_events.select(*_MESSAGE_KEY, F.explode(reset_and_role))
    )


def _assign_parts(messages: DataFrame, part_bytes: int) -> DataFrame:
    """Add ``part`` from the cumulative size of preceding messages, summed per range partition."""
    order_cols = ["turn", "message", "message_id"]
    partitioned = materialize(
        messages.repartitionByRange("conv_id", *order_cols).withColumns(
            {"range": F.spark_partition_id(), "weight": _weight(F.col("message"))}
        )
    )

    def sum_preceding(partition_by: list[str], order_by: list[str]) -> Column:
        window = (
            Window.partitionBy(partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("weight").over(window) - F.col("weight")

    range_key = ["conv_id", "range"]
    ranges = partitioned.groupBy(range_key).agg(F.sum("weight").alias("weight"))
    ranges = ranges.select(
        *range_key, sum_preceding(["conv_id"], ["range"]).alias("before_range")
    )
    with_offsets = lookup(
        partitioned.withColumn("in_range", sum_preceding(range_key, order_cols)),
        ranges,
        range_key,
    )
    return with_offsets.withColumn(
        "part", F.expr(f"(before_range + in_range) DIV {part_bytes}")
    )


def _fold_events(history: Column) -> Column:
    """Build the final message from the last event that set its text and all later deltas."""
    reset_indices = F.transform(
        history, lambda event, i: F.when(~event["appends"], i).otherwise(0)
    )
    chunks = F.slice(history["text"], F.array_max(reset_indices) + 1, F.size(history))
    role = F.try_element_at(F.array_compact(history["role"]), F.lit(-1))
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.array_join(chunks, "").alias("text"),
    )


def _escape_message(message: Column) -> Column:
    role = F.replace(escape(message["role"]), F.lit("\n"), F.lit(ROLE_LINE_FEED))
    return F.struct(
        F.concat(F.lit(TURN_START), role, F.lit("\n")).alias("header"),
        escape(message["text"]).alias("body"),
        (message["role"] == TRAINED_ROLE).alias("trained"),
    )


def _render_turns(turns: Column) -> Column:
    def build_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        span = F.struct((end - F.length(turn["body"])).alias("start"), end.alias("end"))
        return F.when(turn["trained"], span)

    texts = F.transform(
        turns, lambda turn: F.concat(turn["header"], turn["body"], F.lit(TURN_END))
    )
    spans = F.zip_with(
        turns, cumulative_sums(F.transform(texts, F.length)), build_loss_span
    )
    return F.struct(
        F.array_join(texts, "").alias("formatted"),
        F.array_compact(spans).alias("loss_spans"),
    )
