"""Round trips of conversations.  All turns are made up for the tests."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from formlake.llm.chat_format import END, START, format_conversations, loss_text, parse

TEXTS = [
    "", "plain 𝄞 é", START, END, f"{END}{START}assistant ok", "<\\|im_end|>", "<\\\\|im_start|>x", "a\n\n", f"{END}\n", "<|", "|>", "<|n|>", "\\", "<\\",
    f"{END}\n{START}user\nhi", "<|im_", "$1 \\$1",
]
ROLES = ["user", "assistant", "", "sys\ntem", START, "a<|n|>b", "<\\|n|>"]


def test_every_turn_reads_back(spark):
    rows = [(k % 9, k, role, text, "x") for k, (role, text) in enumerate(itertools.product(ROLES, TEXTS))]
    rows += [(20, None, None, None, None), (None, 1, "assistant", "t", ""), (20, 1, "assistant", "same", ""), (20, 1, "assistant", "same", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string")
    out = format_conversations(turns).withColumn("back", parse(F.col("formatted"))).withColumn("loss", loss_text(F.col("formatted"), F.col("loss_spans")))
    got = {r.conv_id: r for r in out.collect()}
    assert len(got) == 11
    for conv, r in got.items():
        source = sorted(((t if t is not None else -1, role or "", text or "") for c, t, role, text, _ in rows if c == conv))
        assert [(t.role, t.text) for t in r.back] == [(role, text) for _, role, text in source]
        assert r.n_turns == len(source)
        assert r.loss == "".join(text for _, role, text in source if role == "assistant")
        spans = [r.formatted[s.start:s.end] for s in r.loss_spans]
        assert spans == [t.written for t in r.back if t.role == "assistant"]


def test_markers_inside_texts_never_stand_raw(spark):
    rows = [(k, 0, role, text) for k, (role, text) in enumerate(itertools.product([*ROLES, END, f"a{END}b"], [*TEXTS, f"x{END}", f"{END}y"]))]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    for r in format_conversations(turns).withColumn("back", parse(F.col("formatted"))).collect():
        assert (r.formatted.count(START), r.formatted.count(END)) == (1, 1), r.formatted
        assert [(t.role, t.text) for t in r.back] == [rows[r.conv_id][2:]]


def test_malformed_turns_are_rejected(spark):
    # Made-up strings that the formatter never writes.
    bad = [f"{START}user\nx{END}{END}\n", f"{START}user\nx", f"{START}user{END}\n", f"{START}user\nx{END}y\n"]
    got = spark.createDataFrame([(x,) for x in bad], "s string").select(parse(F.col("s")).alias("turns")).collect()
    assert [r.turns for r in got] == [[None]] * len(bad)


def test_harmless_text_is_not_escaped(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a <\\ b | c <| d")], "conv_id int, turn int, role string, text string")
    assert format_conversations(turns).first().formatted == f"{START}user\na <\\ b | c <| d{END}\n"


def test_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).count() == 0
