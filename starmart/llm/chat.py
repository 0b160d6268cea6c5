"""Chat formatting whose output reads back to the same turns.

A turn is rendered as

    <|im_start|>role
    text<|im_end|>

Control strings start with ``<|``. The renderer first writes a turn as it is and
parses the result; if that does not give the same role and text back, the turn's
control-like strings are escaped: ``<|`` becomes ``<\\|``, and ``<\\|`` gets one
backslash more. A line break in a role becomes ``<|nl|>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, OPEN = "<|im_start|>", "<|im_end|>\n", r"<\|"
BREAK = "<|nl|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END))


def parse_turns(rendered: Column) -> Column:
    """The turns of rendered text as an array of (role, text).

    NULL if the text does not follow the grammar.
    """
    marked = F.split(F.replace(rendered, F.lit(BREAK), F.lit("\r<nl>")), OPEN)
    return _parse_pieces(marked)


def _parse_pieces(pieces: Column) -> Column:
    head, tail = START[2:], END[2:]
    turn = lambda p: F.struct(
        unescape(F.replace(F.substring_index(F.substr(p, F.lit(len(head) + 1)), "\n", 1),
                           F.lit("\r<nl>"), F.lit("\n"))).alias("role"),
        unescape(F.substr(p, F.locate("\n", p) + 1)).alias("text"))
    good = ((F.element_at(pieces, 1) == "") & (F.size(pieces) % 2 == 1)
            & F.forall(F.transform(pieces, lambda p, i: F.when(i == 0, p == "").when(
                i % 2 == 1, p.startswith(head) & p.contains("\n")).otherwise(p == tail)),
                lambda ok: ok))
    return F.when(good, F.transform(F.filter(pieces, lambda p, i: i % 2 == 1), turn))


def format_chats(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One formatted text per conversation, with its loss mask.

    ``turns`` needs conv_id, turn, role and text; its other columns are ignored.
    Turns follow their number, rows with the same number their role and text;
    every row is a turn, repeated or not. NULL roles and texts are empty, a NULL
    number comes first. Returns conv_id, formatted and loss_spans, the (start,
    length) in characters of each text of ``learn_from``, from 0. No rows give
    no rows.
    """
    plain = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    tried = plain.withColumn("raw", _render(F.col("role"), F.col("text")))
    back = parse_turns(F.col("raw"))
    same = F.coalesce(back == F.array(F.struct("role", "text")), F.lit(False))
    safe_role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(BREAK))
    chosen = (tried.withColumn("same", same)
              .select("conv_id", "turn", "role", "text",
                      F.when(F.col("same"), F.col("role")).otherwise(safe_role).alias("as_role"),
                      F.when(F.col("same"), F.col("text")).otherwise(escape(F.col("text"))).alias("as_text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    through = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rendered = _render(F.col("as_role"), F.col("as_text"))
    ends = F.sum(F.length("rendered").cast("long")).over(through)
    placed = (chosen.withColumn("rendered", rendered)
              .withColumn("place", F.row_number().over(order))
              .withColumn("size", F.length("as_text").cast("long"))
              .withColumn("start", ends - len(END) - F.col("size")))
    span = F.struct("start", F.col("size").alias("length"))
    return (placed.groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct("place", "rendered"))).alias("parts"),
                 F.array_sort(F.collect_list(F.when(F.col("role") == learn_from, span)))
                 .alias("loss_spans"))
            .select("conv_id", F.array_join("parts.rendered", "").alias("formatted"), "loss_spans"))


def read_chats(formatted: DataFrame) -> DataFrame:
    """The conversations of ``format_chats`` read back from their formatted text.

    Adds turns, an array of (role, text), and loss_text, all text under the
    loss mask without escapes. Text that breaks the grammar is an error.
    """
    masked = F.transform("loss_spans", lambda s: unescape(
        F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return (formatted.withColumn("turns", F.coalesce(
                parse_turns(F.col("formatted")),
                F.raise_error(F.lit("formatted text does not follow the chat grammar"))))
            .withColumn("loss_text", F.array_join(masked, "")))
