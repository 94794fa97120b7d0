"""Format conversations for training and parse them back, using only Spark expressions.

A message is ``<s>role<|text|>text</s>``. Consecutive turns with the same role are merged into one
message, with their texts separated by ``<|more|>``. A control string inside a role or text is
escaped with a backslash after its first character, even if it already looks escaped. This prevents
message injection and keeps the escaping reversible. All other text is left unchanged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lonepine.llm.rows import evaluate_once, store
from lonepine.operators.ordering import add_row_numbers
from lonepine.operators.skew import skew_aware_join

OPEN = "<s>"
TEXT = "<|text|>"
MORE = "<|more|>"
CLOSE = "</s>"

_TURN_ORDER = ("unnumbered", "turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Chat formatter and parser. ``reserved`` lists extra tokenizer control strings to escape."""

    trained_roles: tuple[str, ...] = ("assistant",)
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        if not all(re.fullmatch(r"[<\[][^<\[\\]+", token) for token in self.reserved):
            raise ValueError(
                "A reserved string starts with < or [ and has no further <, [ or \\"
            )

    def format(self, turns: DataFrame) -> DataFrame:
        """Aggregate rows of conv_id, turn, role and text into one row per conversation.

        The result has conv_id, the ``formatted`` text, and ``loss_spans`` (start, stop), which are
        code point offsets covering only the escaped texts of the trained roles.

        A null role or text is treated as empty. Turn numbers are used only for ordering: nulls sort
        last, and ties are broken by role and text. Duplicate rows are kept, and rows with a null
        conv_id form one conversation. For conversations too long for a single row, see
        :meth:`format_in_parts`.
        """
        return _format_turns(self._escaped(turns), ["conv_id"])

    def format_in_parts(self, turns: DataFrame, turns_per_part: int) -> DataFrame:
        """Format conversations as one row per zero-based ``part``, each with its own loss spans.

        Concatenating a conversation's parts gives exactly the text from :meth:`format`. A part has
        at most ``turns_per_part`` turns, so no task or row has to hold an entire long conversation.
        """
        if turns_per_part < 1:
            raise ValueError("A part needs at least one turn")
        key_cols = ["conv_id", "part"]
        turn_index = F.col("number") - 1
        numbered = add_row_numbers(
            self._escaped(turns), ["conv_id"], _TURN_ORDER, "number"
        )
        numbered = store(
            numbered.withColumn("part", F.floor(turn_index / turns_per_part))
        )
        first_turns = numbered.filter(turn_index % turns_per_part == 0).select(
            *key_cols, "role"
        )
        last_turns = numbered.filter(F.col("number") % turns_per_part == 0).select(
            *key_cols, "role"
        )
        continuations = store(
            first_turns.intersect(last_turns.withColumn("part", F.col("part") + 1))
        )

        parts = _format_turns(numbered, key_cols)
        for name, offset in (("resumes", 0), ("goes_on", 1)):
            flags = continuations.selectExpr(
                "conv_id", f"part - {offset} as part", f"true as {name}"
            )
            parts = skew_aware_join(parts, flags, key_cols, "left")
        return _strip_boundary_markup(parts).drop("resumes", "goes_on")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into its original turns (role, text), splitting merged messages."""

        def parse_message(fields: Column) -> Column:
            role = self.unescape(fields[0]).alias("role")
            texts = F.split(fields[1], re.escape(MORE))
            return F.transform(
                texts, lambda text: F.struct(role, self.unescape(text).alias("text"))
            )

        messages = F.filter(
            F.split(formatted, f"{OPEN}|{CLOSE}"), lambda message: message != ""
        )
        message_fields = F.transform(
            messages, lambda message: F.split(message, re.escape(TEXT))
        )
        return F.flatten(F.transform(message_fields, parse_message))

    def read_loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return all text covered by the loss mask, unescaped and concatenated."""

        def concat_spans(code_points: Column) -> Column:
            def decode_span(span: Column) -> Column:
                data = F.substring(
                    code_points, 4 * span.start + 1, 4 * (span.stop - span.start)
                )
                # Prepend a space so the decoder does not treat U+FEFF as a byte order mark.
                text = F.decode(
                    F.concat(F.encode(F.lit(" "), "UTF-32"), data), "UTF-32"
                )
                return self.unescape(F.substr(text, F.lit(2)))

            return F.array_join(F.transform(loss_spans, decode_span), "")

        # UTF-32 uses four bytes per code point, so locating a span needs no scan of earlier text.
        return evaluate_once(F.encode(formatted, "UTF-32"), concat_spans)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, f"({self._openers()})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"({self._openers()})\\", "$1")

    def _escaped(self, turns: DataFrame) -> DataFrame:
        role = F.coalesce("role", F.lit(""))
        return turns.select(
            "conv_id",
            F.col("turn").isNull().alias("unnumbered"),
            "turn",
            self.escape(role).alias("role"),
            self.escape(F.coalesce("text", F.lit(""))).alias("text"),
            role.isin(*self.trained_roles).alias("trained"),
        )

    def _openers(self) -> str:
        """Build a regex matching the first character of a control string, escaped or not."""
        controls = (OPEN, TEXT, MORE, CLOSE, *self.reserved)
        suffixes = "|".join(
            rf"(?<={re.escape(c[0])})\\*+{re.escape(c[1:])}" for c in controls
        )
        return rf"[<\[](?={suffixes})"


def _format_turns(turns: DataFrame, key_cols: list[str]) -> DataFrame:
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("stop", "role", "text", "trained"))
    )
    grouped = (
        _with_text_end_offsets(turns, key_cols)
        .groupBy(*key_cols)
        .agg(sorted_turns.alias("turns"))
    )
    spans = F.transform(
        F.filter("turns", lambda turn: turn.trained),
        lambda turn: F.struct(
            (turn.stop - F.length(turn.text)).alias("start"), turn.stop.alias("stop")
        ),
    )
    formatted = F.array_join(_format_messages(F.col("turns")), "")
    return grouped.select(
        *key_cols, formatted.alias("formatted"), spans.alias("loss_spans")
    )


def _strip_boundary_markup(parts: DataFrame) -> DataFrame:
    """Strip the extra header (``resumes``) and closing tag (``goes_on``) of multi-part messages."""
    header_len = F.when(
        F.col("resumes"), F.instr("formatted", TEXT) + len(TEXT) - 1
    ).otherwise(0)
    close_len = F.when(F.col("goes_on"), len(CLOSE)).otherwise(0)
    prefix = F.when(F.col("resumes"), MORE).otherwise("")
    body = F.substring(
        "formatted", header_len + 1, F.length("formatted") - header_len - close_len
    )

    def shift_spans(offset: Column) -> Column:
        return F.transform(
            "loss_spans",
            lambda span: F.struct(
                *((span[bound] + offset).alias(bound) for bound in ("start", "stop"))
            ),
        )

    spans = evaluate_once(F.length(prefix) - header_len, shift_spans)
    return parts.withColumns({"formatted": F.concat(prefix, body), "loss_spans": spans})


def _with_text_end_offsets(turns: DataFrame, key_cols: list[str]) -> DataFrame:
    """Add ``stop``, the end offset of each turn's text within the formatted output."""
    window = Window.partitionBy(*key_cols).orderBy(*_TURN_ORDER)
    previous_role = F.lag("role").over(window)
    header_len = len(OPEN) + F.length("role") + len(TEXT)
    markup_len = (
        F.when(previous_role.isNull(), header_len)
        .when(previous_role == F.col("role"), len(MORE))
        .otherwise(len(CLOSE) + header_len)
    )
    stop = F.sum("width").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return turns.withColumn("width", markup_len + F.length("text")).withColumn(
        "stop", stop.cast("int")
    )


def _format_messages(turns: Column) -> Column:
    """Build one formatted message for each run of consecutive turns with the same role."""

    def is_run_start(index: Column) -> Column:
        return ~F.get(turns, index - 1)["role"].eqNullSafe(turns[index]["role"])

    def format_run(start: Column, next_start: Column) -> Column:
        indices = F.sequence(start, F.coalesce(next_start, F.size(turns)) - 1)
        texts = F.array_join(
            F.transform(indices, lambda index: turns[index]["text"]), MORE
        )
        return F.concat(
            F.lit(OPEN), turns[start]["role"], F.lit(TEXT), texts, F.lit(CLOSE)
        )

    run_starts = F.filter(F.sequence(F.lit(0), F.size(turns) - 1), is_run_start)
    return evaluate_once(
        run_starts,
        lambda starts: F.zip_with(
            starts, F.slice(starts, 2, F.size(starts)), format_run
        ),
    )
