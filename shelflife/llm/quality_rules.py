"""Quality rules for texts: a table of thresholds compiled into column work.

Each rule bounds one measure of a text, or the ratio of two: its length, the length of
its words, symbols per word, the share of stop words, of repeated lines and of words in
repeated passages.  ``judge`` measures every text where it lies and applies all rules,
with built-in functions only and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOL = "[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for was on are with as at be this have from or by not "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als "
    "le la les de des et en un une du que est dans qui pour pas sur au par plus ce "
    "el los las del que y en un una con por para se no su al lo como más pero"
).split()


@dataclass(frozen=True)
class Rule:
    """``low <= amount / per <= high``; without ``per`` the amount itself is bounded."""

    name: str
    amount: str
    per: str | None = None
    low: float | None = None
    high: float | None = None

    def broken(self) -> Column:
        """True where the rule fails; a ratio to nothing breaks no rule."""
        bounds = []
        whole = F.col(self.per) if self.per else F.lit(1)
        if self.low is not None:
            bounds.append(F.col(self.amount) < F.lit(self.low) * whole)
        if self.high is not None:
            bounds.append(F.col(self.amount) > F.lit(self.high) * whole)
        return reduce(Column.__or__, bounds, F.lit(False))


# A text that breaks one of these is refused whatever else the caller asks for.
BASE_RULES = (
    Rule("few words", "n_words", low=50),
    Rule("repeated passages", "n_repeat_words", "n_words", high=0.5),
)
RULES = (
    Rule("word length", "word_chars", "n_words", low=2, high=15),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("stop words", "n_stop_words", "n_words", low=0.02),
    Rule("repeated lines", "n_dup_lines", "n_lines", high=0.5),
)
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words"
)


def _repeated_windows(windows: Column) -> Column:
    """Positions of the windows that occur more than once, found by sorting (NULL if none does)."""
    placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), placed)


def measure(docs: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """``row`` (all columns of ``docs``) and the measures of ``text``, as long columns.

    Words are runs of characters other than white space.  ``n_dup_lines`` counts lines
    with a word that equal an earlier line, ``n_repeat_words`` the words inside
    three-word windows that the text holds twice or more.  Stop words count in lower
    case or with a capital first letter.  A NULL text counts as empty.
    Windows are compared by 64-bit hashes.
    """
    text = F.coalesce("text", F.lit(""))
    cut = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD_CHARACTER)).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOL)).alias("n_symbols"),
    )
    starts = F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))
    hashed = cut.withColumn("windows", F.transform(
        starts, lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))
    ))
    placed = hashed.withColumn("placed", _repeated_windows(F.col("windows")))
    repeated = F.filter("placed", lambda x, i: F.coalesce(
        (x["w"] == F.get("placed", i - 1)["w"]), F.lit(False)
    ) | F.coalesce(x["w"] == F.get("placed", i + 1)["w"], F.lit(False)))
    inside = F.array_distinct(F.flatten(
        F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))
    ))
    frequent = [*stop_words, *[s.capitalize() for s in stop_words]]
    measures = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("placed").isNull(), 0).otherwise(F.size(inside)).cast("long")
        .alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter("words", lambda w: w.isin(*frequent))).cast("long").alias("n_stop_words"),
    )
    # A generated row is computed once; a filter on plain columns would measure every text anew.
    return placed.select("row", F.inline(F.array(measures)))


def judge(
    docs: DataFrame, rules: Sequence[Rule] = RULES, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """``row``, the measures, ``base_failed``, ``broken`` (names of broken rules) and ``kept``.

    A row is kept if it breaks no rule.  NULL and empty texts have too few words and
    are refused; repeated rows are judged alike; an empty table gives an empty result.
    ``row`` holds the input columns, so their names never clash with the measures.
    """
    every = (*BASE_RULES, *rules)
    broken = F.filter(
        F.array(*[F.when(r.broken(), F.lit(r.name)) for r in every]), lambda name: name.isNotNull()
    )
    base_failed = reduce(Column.__or__, [r.broken() for r in BASE_RULES])
    return measure(docs, stop_words).select(
        "row", *MEASURES, base_failed.alias("base_failed"), broken.alias("broken")
    ).withColumn("kept", F.size("broken") == 0)


def keep_good(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` whose text breaks no rule, columns unchanged."""
    return judge(docs, **options).where("kept").select("row.*")
