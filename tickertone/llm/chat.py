r"""Format conversation turns as training text with a loss mask, using only native Spark expressions.

Consecutive turns with the same role are merged into one message::

    <|im_start|>user
    first turn<|im_sep|>second turn<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Every special token starts with ``<|``. Roles and texts are escaped by inserting a backslash after each ``<`` that
precedes ``|`` or a backslash. This prevents special token injection and lets the original turns be recovered exactly.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.spreading import with_row_numbers
from tickertone.operators.joins import broadcast_if_small

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
LINE_FEED_IN_ROLE = "<|lf|>"

_MESSAGES_SCHEMA = "array<struct<role: string, opening: string, texts: array<string>>>"
_LOSS_MASK_SCHEMA = "struct<position: int, spans: array<struct<start: int, end: int>>>"


def format_conversations(
    turns_df: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Build ``formatted`` and ``loss_spans`` for each conversation from ``conv_id``, ``turn``, ``role`` and ``text``.

    Each turn with a role in ``loss_roles`` gets one span over its text (zero-based code point offsets ``start`` and
    ``end``, end exclusive). A conversation produces one row with ``part`` 0 unless it exceeds ``turns_per_part`` turns.
    Longer conversations are flagged ``is_split`` and split into parts of that many turns, regardless of turn numbering.
    Concatenating the parts in order gives exactly the full transcript, so a message may continue in the next part.
    Span offsets are relative to the start of their part.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    return format_conversation_parts(turns_df, loss_roles, turns_per_part).drop(
        "continued_role"
    )


def format_conversation_parts(
    turns_df: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format like :func:`format_conversations`, adding ``continued_role`` (null unless a part starts mid-message)."""
    if turns_per_part < 1:
        raise ValueError("a part holds at least one turn")
    normalized_df = turns_df.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    is_in_part = F.col("step") == 0
    group_keys = ["conv_id", "is_split", "part"]
    grouped = _split_into_parts(normalized_df, turns_per_part).groupBy(*group_keys)
    parts_df = grouped.agg(
        F.sort_array(
            F.collect_list(F.when(is_in_part, F.struct(*_turn_order())))
        ).alias("turns"),
        F.expr("max(if(step = 1, role, NULL)) AS role_before"),
        F.expr("max(if(step = -1, role, NULL)) AS role_after"),
    )
    parts_df = parts_df.filter("size(turns) > 0").withColumn(
        "messages", _merged(F.col("turns"), F.col("role_before"))
    )
    end_token = F.when(
        F.expr("try_element_at(turns, -1).role = role_after"), ""
    ).otherwise(END)
    return parts_df.select(
        *group_keys,
        F.concat(
            F.array_join(F.transform("messages", _render_message), END), end_token
        ).alias("formatted"),
        _loss_spans(F.col("messages"), loss_roles).alias("loss_spans"),
        F.expr(
            "if(get(turns, 0).role = role_before, role_before, NULL) AS continued_role"
        ),
    )


def parse_turns(formatted: Column, continued_role: Column | None = None) -> Column:
    """Parse formatted text into an array of ``role`` and ``text`` structs, reversing the merging and escaping.

    If the text is a part that starts mid-message, the turns of that message are assigned ``continued_role``.
    """

    def parse_message(message: Column) -> Column:
        is_continuation = message.startswith(SEPARATOR)
        header = F.substr(F.substring_index(message, "\n", 1), F.lit(len(START) + 1))
        header_role = _unescape(
            F.replace(header, F.lit(LINE_FEED_IN_ROLE), F.lit("\n"))
        )
        role = F.when(is_continuation, continued_role).otherwise(header_role)
        body = F.when(
            is_continuation, F.substr(message, F.lit(len(SEPARATOR) + 1))
        ).otherwise(F.split(message, "\n", 2)[1])
        texts = F.split(body, re.escape(SEPARATOR))
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), _unescape(text).alias("text")),
        )

    messages = F.filter(
        F.split(formatted, re.escape(END)), lambda message: message != ""
    )
    return F.flatten(F.transform(messages, parse_message))


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text covered by each span of the loss mask."""
    return F.transform(
        loss_spans,
        lambda span: _unescape(
            F.substr(formatted, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _turn_order() -> list[Column | str]:
    return [F.isnull("turn"), "turn", "role", "text"]


def _split_into_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign turns to parts, computing row numbers only for conversations that need splitting.

    A turn has ``step`` 0 in its own part. At a part boundary, its role is also copied to the next part (``step`` 1)
    or the previous part (``step`` -1).
    """
    turn_counts_df = turns_df.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids_df = broadcast_if_small(
        turn_counts_df.filter(F.col("count") > turns_per_part)
    )
    short_df, long_df = (
        turns_df.join(long_ids_df, F.expr("conv_id <=> long_id"), how)
        for how in ("left_anti", "left_semi")
    )
    short_df = short_df.selectExpr("*", "false AS is_split", "0L AS part", "0 AS step")
    if long_ids_df.isEmpty():
        return short_df
    numbered_df = with_row_numbers(long_df, "conv_id", _turn_order())
    part_expr = f"(number + step) DIV {turns_per_part}"
    exploded_df = numbered_df.selectExpr("*", "explode(array(-1, 0, 1)) AS step")
    assigned_df = exploded_df.filter(
        f"step = 0 OR {part_expr} != number DIV {turns_per_part}"
    )
    return short_df.union(
        assigned_df.selectExpr(
            "conv_id",
            "turn",
            "role",
            "if(step = 0, text, '')",
            "true",
            part_expr,
            "step",
        )
    )


def _merged(turns: Column, role_before: Column) -> Column:
    """Merge consecutive sorted turns with the same role into messages, each with a role, a prefix and escaped texts."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = F.try_element_at(messages, F.lit(-1))
        text = _escape(turn["text"])
        merged_message = last_message.withField(
            "texts", F.array_append(last_message["texts"], text)
        )
        prefix = F.when(
            last_message.isNull() & (turn["role"] == role_before), SEPARATOR
        ).otherwise(_render_header(turn))
        new_message = F.struct(
            turn["role"].alias("role"),
            prefix.alias("opening"),
            F.array(text).alias("texts"),
        )
        updated_messages = F.array_append(
            F.slice(messages, 1, F.size(messages) - 1), merged_message
        )
        return F.when(last_message["role"] == turn["role"], updated_messages).otherwise(
            F.array_append(messages, new_message)
        )

    return F.aggregate(turns, F.array().cast(_MESSAGES_SCHEMA), append_turn)


def _render_header(message: Column) -> Column:
    role = F.replace(_escape(message["role"]), F.lit("\n"), F.lit(LINE_FEED_IN_ROLE))
    return F.concat(F.lit(START), role, F.lit("\n"))


def _render_message(message: Column) -> Column:
    return F.concat(message["opening"], F.array_join(message["texts"], SEPARATOR))


def _loss_spans(messages: Column, loss_roles: Sequence[str]) -> Column:
    def accumulate_message(acc: Column, message: Column) -> Column:
        def accumulate_text(acc: Column, text: Column) -> Column:
            start = acc["position"]
            end = acc["position"] + F.length(text)
            updated_spans = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(message["role"].isin(*loss_roles), updated_spans).otherwise(
                acc["spans"]
            )
            return F.struct(
                (end + len(SEPARATOR)).alias("position"), spans.alias("spans")
            )

        def finish_message(acc: Column) -> Column:
            return acc.withField(
                "position", acc["position"] - len(SEPARATOR) + len(END)
            )

        initial_acc = acc.withField(
            "position", acc["position"] + F.length(message["opening"])
        )
        return F.aggregate(
            message["texts"], initial_acc, accumulate_text, finish_message
        )

    return F.aggregate(
        messages,
        F.struct(F.lit(0), F.array()).cast(_LOSS_MASK_SCHEMA),
        accumulate_message,
    )["spans"]


def _escape(text: Column) -> Column:
    return F.replace(
        F.replace(text, F.lit("<\\"), F.lit("<\\\\")), F.lit("<|"), F.lit("<\\|")
    )


def _unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))
