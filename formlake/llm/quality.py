"""Quality rules: a threshold table compiled into one Spark projection.

A rule bounds one figure of a text.  All figures and all rules together are a single
column expression of built-in functions, so a scan judges every document in one pass
without shuffles or user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.llm.expressions import let

_WHITE_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"

#: Very frequent short words of English, French, German and Spanish.
STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the",
    "this", "to", "was", "with",
    "au", "avec", "dans", "de", "des", "du", "elle", "en", "est", "et", "il", "la", "le", "les", "par", "pas", "pour",
    "que", "qui", "sur", "un", "une",
    "auf", "das", "dem", "den", "der", "die", "ein", "eine", "für", "im", "ist", "mit", "nicht", "sich", "und", "von",
    "zu",
    "al", "como", "con", "del", "el", "es", "las", "los", "no", "para", "por", "se", "su", "y",
)


@dataclass(frozen=True)
class Rule:
    """``figure``, or its ratio to the figure ``per``, must lie within low ... high; None is
    open, and a ratio to zero breaks no rule."""

    name: str
    figure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None


#: Rules every document must pass.
BASE_RULES = (
    Rule("too_few_words", "n_words", low=50),
    Rule("repeated_word_runs", "n_repeat_words", per="n_words", high=0.5),
)

#: Rules that tell prose from lists, tables, markup and noise.
PROSE_RULES = (
    Rule("word_length", "word_chars", per="n_words", low=2, high=20),
    Rule("symbols_per_word", "n_symbols", per="n_words", high=0.25),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", high=0.5),
    Rule("stop_words", "n_stop_words", per="n_words", low=0.02),
)

FIGURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")


def quality_figures(text: Column) -> Column:
    """The figures of one text as a struct of longs; null counts as an empty text.

    n_words (runs without ASCII white space), word_chars (their code points), n_symbols,
    n_lines (lines with a word), n_dup_lines (those equal to an earlier one),
    n_repeat_words (words inside three-word windows that the text holds twice or more)
    and n_stop_words.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(F.translate(text, _WHITE_SPACE, " " * len(_WHITE_SPACE)), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, _WHITE_SPACE, "") != "")
    by_words = let(words, lambda w: F.struct(
        F.size(w).alias("n"), _repeated(w).alias("repeated"),
        F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS))).alias("stop"),
    ))
    by_lines = let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again")))
    symbols = F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))
    return let(F.struct(by_words.alias("w"), by_lines.alias("l")), lambda x: F.struct(
        x["w"]["n"].cast("long").alias("n_words"), F.length(F.translate(text, _WHITE_SPACE, "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"), x["l"]["n"].cast("long").alias("n_lines"),
        x["l"]["again"].cast("long").alias("n_dup_lines"), x["w"]["repeated"].cast("long").alias("n_repeat_words"),
        x["w"]["stop"].cast("long").alias("n_stop_words"),
    ))


def _repeated(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more.

    Equal windows are neighbours once (hash, place) pairs are sorted; texts without any
    equal pair skip the sort.
    """
    hashes = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                         lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def count(h: Column) -> Column:
        pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        twice = let(pairs, lambda p: F.filter(p, lambda x, j: F.coalesce(x["h"] == F.get(p, j - 1)["h"], F.lit(False))
                                              | F.coalesce(x["h"] == F.get(p, j + 1)["h"], F.lit(False))))
        places = F.sort_array(F.transform(twice, lambda x: x["i"]))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(places, start, lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")))["n"]

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(count(h)))


def failed_rules(figures: Column, rules: tuple[Rule, ...]) -> Column:
    """The names of the rules that a struct of figures breaks."""
    checks = []
    for rule in rules:
        value = figures[rule.figure]
        if rule.per:
            value = value / F.nullif(figures[rule.per], F.lit(0))
        broken = F.lit(False)
        if rule.low is not None:
            broken = broken | (value < rule.low)
        if rule.high is not None:
            broken = broken | (value > rule.high)
        checks.append(F.when(broken, F.lit(rule.name)))
    return F.array_compact(F.array(*checks))


def judge_quality(docs: DataFrame, *, text: str = "text", base: tuple[Rule, ...] = BASE_RULES,
                  rules: tuple[Rule, ...] = PROSE_RULES, into: str = "quality") -> DataFrame:
    """All rows and columns with a struct column ``into``: the figures, base_failed and
    failed (names of broken rules) and kept.  An older column of that name is replaced.
    Null and empty texts have no words and fail; repeated rows are judged alike."""
    def judged(figures: Column) -> Column:
        return let(F.struct(failed_rules(figures, base).alias("base"), failed_rules(figures, rules).alias("more")), lambda x: F.struct(
            *(figures[c].alias(c) for c in FIGURES), x["base"].alias("base_failed"), x["more"].alias("failed"),
            ((F.size(x["base"]) == 0) & (F.size(x["more"]) == 0)).alias("kept")))

    # One expression, so that a filter on the verdict computes the figures once.
    return docs.withColumn(into, let(quality_figures(F.col(text)), judged))
