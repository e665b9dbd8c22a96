"""Rule-based document quality: one projection measures a text and tests it against a table of thresholds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import SPACES, split_words

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, French, Spanish and German.
STOP_WORDS = (
    "the be is are was to of and a in that have it for on with as by this from or an at not "
    "le la les de des du un une et en que qui est dans pour par sur avec au pas il elle "
    "el los las del y es se con una su al lo como más por para no "
    "der die das und ist ein eine zu den von mit dem nicht im auf für sich auch als"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes if its ``ratio`` lies between ``low`` and ``high``, both included."""

    name: str
    ratio: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("word_length", "mean_word_length", 2.0, 15.0),
    Rule("symbols", "symbols_per_word", high=0.1),
    Rule("stop_words", "stop_word_share", low=0.02),
    Rule("repeated_lines", "repeated_line_share", high=0.3),
    Rule("list_lines", "list_line_share", high=0.9),
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW = 3


def _repeated_words(hashes: Column, ordered: Column) -> Column:
    """How many words lie in a window that occurs twice or more.

    ``ordered`` holds (hash, position) of every window, sorted, so equal
    windows are neighbours. Their positions, sorted again, each cover WINDOW
    words less what the next one covers too.
    """
    same = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
    repeated = F.filter(ordered, lambda w, i: same(w, F.get(ordered, i - 1)) | same(w, F.get(ordered, i + 1)))
    return F.sort_array(F.transform(repeated, lambda w: w["at"]))


def _covered(starts: Column) -> Column:
    steps = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def _passes(rule: Rule) -> Column:
    value, tests = F.col(rule.ratio), F.lit(True)
    if rule.low is not None:
        tests = tests & (value >= rule.low)
    if rule.high is not None:
        tests = tests & (value <= rule.high)
    return tests


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts, ratios and a verdict for every document.

    ``base_failed`` marks texts of under 50 words or with over half of their
    words in repeated three-word windows; ``kept`` those that pass this and
    every rule. ``failed_rules`` names the rules that a text breaks. Windows
    are compared by a 64-bit hash within one text. A null text counts as an
    empty one, which has no words and fails. Repeated rows are judged alike,
    each on its own; other columns of ``docs`` are not read.
    """
    blank = lambda c: F.translate(c, SPACES, "")
    body = F.coalesce(docs[text], F.lit(""))
    parts = docs.select(
        docs[key].alias("key"),
        F.length(blank(body)).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        split_words(body).alias("words"),
        F.filter(F.split(body, "\n"), lambda line: blank(line) != "").alias("lines"),
    )
    last = F.size("words") - WINDOW
    windows = F.when(
        last > 0,
        F.transform(
            F.sequence(F.lit(0), last),
            lambda i: F.xxhash64(*(F.get(F.col("words"), i + k) for k in range(WINDOW))),
        ),
    )
    hashed = parts.withColumn("hashes", windows)
    ordered = F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    sorted_windows = hashed.withColumn(
        "ordered", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), ordered)
    )
    starts = sorted_windows.withColumn("starts", _repeated_words(F.col("hashes"), F.col("ordered")))
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    n_lines = F.size("lines")
    measured = starts.select(
        "key",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (n_lines - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered(F.col("starts")), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).alias("stop_words"),
        F.size(F.filter("lines", lambda line: F.ltrim(line).rlike("^[-*•]"))).alias("list_lines"),
        n_lines.alias("lines"),
    ).withColumns(
        {
            "mean_word_length": share(F.col("word_chars"), F.col("n_words")),
            "symbols_per_word": share(F.col("n_symbols"), F.col("n_words")),
            "stop_word_share": share(F.col("stop_words"), F.col("n_words")),
            "repeated_line_share": share(F.col("n_dup_lines"), F.col("lines")),
            "list_line_share": share(F.col("list_lines"), F.col("lines")),
        }
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    failed = F.filter(F.array(*(F.when(~_passes(r), F.lit(r.name)) for r in rules)), lambda name: name.isNotNull())
    judged = measured.withColumns({"base_failed": base_failed, "failed_rules": failed})
    return judged.select(
        F.col("key").alias(key),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"),
        "failed_rules", "mean_word_length", "symbols_per_word", "stop_word_share", "repeated_line_share", "list_line_share",
    )
