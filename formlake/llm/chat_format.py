"""Chat formatting with a grammar that reads back exactly.

A conversation becomes one string of turns, ``<|im_start|>role\\ntext<|im_end|>\\n``.  A
deterministic parser reads each rendered turn again; where the role or text that comes
back differs from the source, the turn holds control strings of its own and is written
escaped.  Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.llm.expressions import let

START, END = "<|im_start|>", "<|im_end|>"
_CLOSE = END + "\n"


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|`` and one more into every ``<\\|``, ``<\\\\|`` ..."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``; text without ``<\\|`` stays as it is."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """A role ends its line, so a line break inside one is written as a control string."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<|n|>"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<|n|>"), F.lit("\n")))


def parse(formatted: Column) -> Column:
    """The turns of a formatted string as structs role, text and written (the text's
    characters as they stand there).

    A turn ends at its first ``<|im_end|>``; one that has none, or anything but a line break
    after it, is null."""
    turns = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)

    def turn(x: Column) -> Column:
        body = F.substring_index(x, END, 1)
        head = F.instr(body, "\n")
        written = F.substring(body, head + 1, F.length(body))
        return F.when((head > 0) & (F.concat(body, F.lit(_CLOSE)) == x), F.struct(
            _unescape_role(F.substring(body, F.lit(1), head - 1)).alias("role"), unescape(written).alias("text"), written.alias("written")))

    return F.transform(turns, turn)


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(_CLOSE))


def render_turn(role: Column, text: Column) -> Column:
    """One turn, escaped only if it would not read back as itself."""
    def checked(plain: Column) -> Column:
        back = parse(plain)
        same = (F.size(back) == 1) & (F.get(back, F.lit(0))["role"] == role) & (F.get(back, F.lit(0))["text"] == text)
        return F.when(same, plain).otherwise(_render(_escape_role(role), escape(text)))

    return let(_render(role, text), checked)


def format_conversations(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: the formatted string and what a model learns from.

    Returns the conversation's id, n_turns, ``formatted`` and ``loss_spans``, the places
    (code points, end exclusive) of the texts of the roles in ``learn``; markers are never
    among them.  Turns are ordered by number (null first), then role and text; repeated
    rows are turns of their own.  Null roles and texts are empty, a null id is a
    conversation like any other, and other columns are ignored.
    """
    rows = turns.select(F.col(conversation).alias("conv_id"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")).alias("t"))
    written = rows.select("conv_id", F.struct("t.*", render_turn(F.col("t.role"), F.col("t.text")).alias("written")).alias("t"))
    whole = written.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    start = F.struct(F.lit(0).alias("at"), F.from_json(F.lit("[]"), "array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, t: Column) -> Column:
        end = state["at"] + F.length(t["written"])
        head = state["at"] + len(START) + F.instr(F.substring(t["written"], len(START) + 1, F.length(t["written"])), "\n")
        span = F.struct(head.alias("start"), (end - len(_CLOSE)).alias("end"))
        return F.struct(end.alias("at"), F.when(t["role"].isin(*learn), F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return whole.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns.written", "").alias("formatted"),
        F.aggregate("turns", start, step)["spans"].alias("loss_spans"))


def loss_text(formatted: Column, spans: Column) -> Column:
    """The unescaped text under the loss spans, one text after the other."""
    return let(formatted, lambda whole: F.array_join(
        F.transform(spans, lambda s: unescape(F.substring(whole, s["start"] + 1, s["end"] - s["start"]))), ""))
