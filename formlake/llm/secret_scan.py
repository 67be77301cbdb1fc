"""Secret scan: fixed credential patterns, and character Markov models for the rest.

Credentials of known shape are found by regular expressions.  Other long tokens are
scored by two first-order character models, one of random strings and one of ordinary
words and identifiers: a token whose log-likelihood ratio favours the random model is a
secret.  Both models are counts of character pairs in labelled samples.  Training,
search and redaction use built-in Spark functions only.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.llm.expressions import let

#: Kinds of fixed shape in the order in which ties are listed: the pattern, and the
#: least length of its last group (0: the pattern itself says it).
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0),
    "hex": (r"[0-9a-f]{24,}", 0),
}
#: Tokens that the character models judge.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
RANDOM = "random"

#: Characters that the models tell apart; all others share place 0.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_SIZE = len(ALPHABET) + 1

_SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def labelled_samples(docs: DataFrame, *, text: str = "text", sample_rows: int = 200) -> DataFrame:
    """(token, is_random) for training, from at most ``sample_rows`` documents.

    Ordinary samples are their distinct words and identifiers made of them; random ones
    are digests of the same words in hexadecimal and base64.
    """
    words = docs.select(text).limit(sample_rows).select(
        F.explode(F.regexp_extract_all(F.col(text), F.lit(r"[A-Za-z]{2,}"), 0)).alias("w")).distinct()
    digest = F.sha2("w", 256)
    form = F.pmod(F.xxhash64("w"), F.lit(4))
    random = (F.when(form == 0, digest).when(form == 1, F.upper(digest))
              .otherwise(F.translate(F.base64(F.unhex(digest)), "=", "")))
    return words.select(F.explode(F.array(
        F.struct(F.col("w").alias("token"), F.lit(False).alias("is_random")),
        F.struct(F.concat_ws("_", F.lower("w"), "w").alias("token"), F.lit(False).alias("is_random")),
        F.struct(random.alias("token"), F.lit(True).alias("is_random")),
    )).alias("s")).select("s.*")


def _places(token: Column) -> Column:
    """Each character's place in the alphabet."""
    return F.transform(F.array_remove(F.split(token, ""), ""), lambda c: F.instr(F.lit(ALPHABET), c))


def train_models(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio (random against ordinary) of every pair of characters.

    The result has one entry for each pair of the fixed alphabet, whatever the number of
    samples; pairs unseen in a class count as seen once.  Without samples all are zero.
    """
    pairs = let(_places(F.col("token")), lambda p: F.transform(F.slice(p, 2, 1 << 30), lambda b, i: F.get(p, i) * _SIZE + b))
    pairs = (samples.where("token is not null and is_random is not null")
             .select("is_random", F.explode(pairs).alias("pair")).groupBy("pair", "is_random").count())
    counts = {(r.pair, r.is_random): r["count"] for r in pairs.collect()}  # at most 2 * _SIZE ** 2 rows
    ratio = [0.0] * (_SIZE * _SIZE)
    logs = {}
    for label in (True, False):
        for a in range(_SIZE):
            row = [counts.get((a * _SIZE + b, label), 0) + 1 for b in range(_SIZE)]
            logs[label, a] = [math.log(n / sum(row)) for n in row]
    for a in range(_SIZE):
        for b in range(_SIZE):
            ratio[a * _SIZE + b] = round(logs[True, a][b] - logs[False, a][b], 4)
    return ratio


def randomness(token: Column, model: list[float]) -> Column:
    """The log-likelihood ratio of a token per character pair."""
    table = F.from_json(F.lit(json.dumps(model)), "array<double>")
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))

    def step(state: Column, place: Column) -> Column:
        ratio = F.when(state["last"] < 0, F.lit(0.0)).otherwise(F.get(table, state["last"] * _SIZE + place))
        return F.struct(place.alias("last"), (state["sum"] + ratio).alias("sum"))

    return F.aggregate(_places(token), start, step)["sum"] / F.greatest(F.length(token) - 1, F.lit(1))


def _found(text: Column, pattern: str, group: int) -> Column:
    """Matches of a pattern as structs start, end (code points) and value (of the group).

    The pieces between the matches and the matches themselves add up to the places.
    """
    pieces, whole = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), 0)
    values = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), group)
    none = F.from_json(F.lit("[]"), "array<struct<start:int,end:int,value:string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("all"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["piece"])
        end = begin + F.length(x["whole"])
        return F.struct(end.alias("at"), F.concat(state["all"], F.array(F.struct(begin.alias("start"), end.alias("end"), x["value"].alias("value")))).alias("all"))

    rows = F.filter(F.arrays_zip(pieces.alias("piece"), whole.alias("whole"), values.alias("value")), lambda x: x["whole"].isNotNull())
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(rows, start, step)["all"]).otherwise(none)


def _at_least(length: int) -> Callable[[Column], Column]:
    return lambda x: F.length(x["value"]) >= length


def _of_kind(found: Column, rank: int, kind: str) -> Column:
    return F.transform(found, lambda x: F.struct(
        x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"), F.lit(kind).alias("kind"))).cast(_SPAN)


def secret_spans(text: Column, model: list[float], threshold: float = 0.0) -> Column:
    """All secrets of a text as structs start, rank, end and kind, by start, then kind.

    Spans are in code points, end exclusive.  Fixed patterns match leftmost and without
    overlap within their kind; the models add tokens that no fixed pattern touches.
    """
    fixed = F.concat(*(
        _of_kind(F.filter(_found(text, pattern, 1 if least else 0), _at_least(least)), rank, kind)
        for rank, (kind, (pattern, least)) in enumerate(PATTERNS.items())
    ))

    def with_random(spans: Column) -> Column:
        def apart(x: Column) -> Column:
            return ~F.exists(spans, lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"]))

        tokens = F.filter(_found(text, TOKEN, 0), lambda x: (randomness(x["value"], model) > threshold) & apart(x))
        return F.sort_array(F.concat(spans, _of_kind(tokens, len(PATTERNS), RANDOM)))

    return let(fixed, with_random)


def scan_secrets(docs: DataFrame, model: list[float], *, text: str = "text", threshold: float = 0.0,
                 into: str = "secrets") -> DataFrame:
    """All rows and columns with an array column ``into`` of the text's secrets.

    Null and empty texts have none.  An older column of that name is replaced; repeated
    rows are scanned alike.
    """
    return docs.withColumn(into, secret_spans(F.coalesce(F.col(text), F.lit("")), model, threshold))


def redact(text: Column, spans: Column, mark: str = "[REDACTED]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        inside = s["start"] < state["at"]
        between = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(inside, state["out"]).otherwise(F.concat(state["out"], between, F.lit(mark))).alias("out"))

    whole = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
