"""Drop lines whose template recurs across documents.

Lines are parsed like log messages, by a tree of fixed depth: the number of
words, then the leading words, then the constant part of the rest.  Words with
a digit are variable fields.  Other words may vary as well.  In longer lines the
rest is cut into thirds and a line belongs to the three templates that each leave
one third open.  Shorter lines of equal length with equal leading words are a leaf
of the tree.  Positions in which nearly all of a leaf's lines agree are its
constants, the others its variable fields.  Prose that happens to start alike
differs in most positions, the more so the larger the corpus, and is left alone.

Copies of one document share all their lines without any of them being
boilerplate.  So a template recurs only if it stands in several groups of texts
that are no copies of each other: two for long lines, five for short ones, which
may agree by chance.  Every text is compared with the first one of each template
it has.  They are copies if they are alike as a whole, or if they still are
without the lines they share: edited copies are, texts with the same notice are not.
If nothing else is left of one of them, half of the whole must be alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.llm.common import materialize, small_batches
from shelflife.llm.components import connected_components
from shelflife.llm.shingle_join import similar
from shelflife.llm.shingles import Shingler

MIN_WORDS = 3
LEADING_WORDS = 2
MIN_OPEN_WORDS = 9
MIN_GROUPS = 5
MIN_GROUPS_LONG = 2
#: Share of a leaf's groups of texts that must have a word in its place for it to be constant.
MIN_CONSTANT = 0.75
MIN_REST_ALIKE = 0.3
MIN_WHOLE_ALIKE = 0.5
MIN_LOOKED_AT = 0.05
PAIRS_PER_BLOCK = 500
TEXTS_REMEMBERED = 1_000_000
_DIGIT = re.compile(r"\d")


def templates(line: str) -> list[str]:
    """The templates of a line, ``<*>`` for each open field.

    Lines of a few words and lines that are all fields, such as rows of numbers, have none.
    """
    words = line.split()
    if len(words) < MIN_WORDS:
        return []
    if _DIGIT.search(line):
        words = ["<*>" if _DIGIT.search(word) else word for word in words]
        if len(set(words)) == 1:
            return []
    head = f"{len(words)} {' '.join(words[:LEADING_WORDS])} "
    rest = words[LEADING_WORDS:]
    if len(rest) < MIN_OPEN_WORDS:
        return [head + " ".join(rest)]
    third, more = divmod(len(rest), 3)
    ends = [0, third + (more > 0), 2 * third + more, len(rest)]
    parts = [" ".join(rest[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
    return [head + " ".join(parts[:k] + ["<*>"] + parts[k + 1 :]) for k in range(3)]


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def _text_key() -> list[Column]:
    """Two hashes that stand for a whole text; what is dropped depends on the text alone."""
    return [F.xxhash64("text").alias("__text"), F.hash("text").alias("__check")]


def _frequent(lines: DataFrame, owner: str, key: str = "template") -> DataFrame:
    """The keys that stand in as many different ``owner`` values as they need."""
    return (
        lines.groupBy(key, "needed", owner).agg(F.lit(1).alias("one"))
        .groupBy(key, "needed").agg(F.count("one").alias("n"))
        .where("n >= needed").select(key)
    )


def _line_sets(text: str) -> tuple[list[tuple[str, set[str]]], set[str]]:
    """The lines of a text, each with its templates, and the templates of all of them."""
    lines = [(line, set(templates(line)) or {line}) for line in text.split("\n")]
    return lines, set().union(*(found for _, found in lines))


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Share of two sets' members that both have; 0 if both are empty."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / max(1, len(a) + len(b) - common)


def _copies(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of texts that are copies of each other, edited ones included."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(fields=True)
        for batch in small_batches(batches):
            for start in range(0, len(batch), PAIRS_PER_BLOCK):
                part = batch[start : start + PAIRS_PER_BLOCK]
                held = dict(zip(part["a"], part["x"], strict=True))
                held |= dict(zip(part["b"], part["y"], strict=True))
                sets = dict(zip(held, shingler.sets(held.values()), strict=True))
                ends = list(zip(part["a"], part["b"], strict=True))
                good = np.asarray([similar(sets[a], sets[b]) for a, b in ends])
                # Texts that hardly share a shingle are not alike without their common lines either.
                open_ = [k for k in np.flatnonzero(~good)
                         if overlap(*(sets[key] for key in ends[k])) >= MIN_LOOKED_AT]
                lines = {key: _line_sets(held[key])
                         for key in {key for k in open_ for key in ends[k]}}
                sides = [(lines[a], lines[b]) for k in open_ for a, b in (ends[k], ends[k][::-1])]
                # Both texts without the lines that have a template in common.
                found = shingler.sets(
                    "\n".join(line for line, known in mine if known.isdisjoint(theirs))
                    for (mine, _), (_, theirs) in sides
                )
                for k, a, b in zip(open_, found, found, strict=False):
                    least = MIN_REST_ALIKE
                    if not len(a) or not len(b):
                        a, b = (sets[key] for key in ends[k])
                        least = MIN_WHOLE_ALIKE
                    good[k] = overlap(a, b) >= least
                yield part.loc[good, ["a", "b"]]

    left = texts.select(F.col("__text").alias("a"), F.col("text").alias("x"))
    right = texts.select(F.col("__text").alias("b"), F.col("text").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInPandas(
        check, "a long, b long"
    )


def _line_templates(docs: DataFrame) -> DataFrame:
    """``__text, __check, line, template, needed, leaf, words`` of every line that has a template.

    ``leaf`` and ``words`` are those of short lines, with masked fields; NULL for longer ones.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in small_batches(batches):
            # Copies add nothing; those that other tasks meet do no harm.
            batch = batch[~(batch["__text"].isin(seen) | batch["__text"].duplicated())]
            batch = batch.reset_index(drop=True)
            seen = (set() if len(seen) > TEXTS_REMEMBERED else seen) | set(batch["__text"])
            rows, counts = [], []
            for text in batch["text"]:
                before = len(rows)
                for number, line in enumerate(text.split("\n")):
                    found = templates(line)
                    if len(found) == 1:
                        size, *words = found[0].split(" ")
                        leaf = _hash(" ".join([size, *words[:LEADING_WORDS]]))
                        rows.append((number, _hash(found[0]), MIN_GROUPS, leaf, " ".join(words)))
                    else:
                        rows += [(number, _hash(t), MIN_GROUPS_LONG, None, None) for t in found]
                counts.append(len(rows) - before)
            keys = batch[["__text", "__check"]]
            keys = keys.loc[keys.index.repeat(counts)].reset_index(drop=True)
            found = pd.DataFrame(rows, columns=["line", "template", "needed", "leaf", "words"])
            yield keys.join(found.astype({"leaf": "Int64"}))

    return docs.select("text", *_text_key()).mapInPandas(
        parse, "__text long, __check int, line int, template long, needed int, leaf long, words string"
    )


def _leaf_constants(short: DataFrame) -> DataFrame:
    """``leaf, constants`` of the leaves with a template: the places and words that hardly vary.

    Just over half of all words are constant, one behind the leading ones at least.
    ``short`` has ``leaf, words, group``; each group of texts counts once.
    """
    sizes = (
        short.groupBy("leaf", "group").agg(F.max(F.size(F.split("words", " "))).alias("size"))
        .groupBy("leaf").agg(F.count("group").alias("groups"), F.max("size").alias("size"))
        .where(F.col("groups") >= MIN_GROUPS)
    )
    return (
        short.select("leaf", "group", F.posexplode(F.split("words", " ")).alias("place", "word"))
        .where(F.col("place") >= LEADING_WORDS)
        .groupBy("leaf", "place", "word", "group").agg(F.lit(1).alias("one"))
        .groupBy("leaf", "place", "word").agg(F.count("one").alias("n"))
        .join(sizes, "leaf").where(F.col("n") >= MIN_CONSTANT * F.col("groups"))
        .groupBy("leaf", "size").agg(F.collect_list(F.struct("place", "word")).alias("constants"))
        .where(2 * (F.size("constants") + LEADING_WORDS) > F.col("size"))
        .select("leaf", "constants")
    )


def _opened(lines: DataFrame) -> DataFrame:
    """``lines`` and, for short lines that fit the template of their leaf, a row with that template."""
    short = lines.where("leaf IS NOT NULL")
    words = F.split("words", " ")
    fitting = short.join(materialize(_leaf_constants(short), "leaf-constants"), "leaf").where(
        F.forall("constants", lambda c: F.get(words, c["place"]) == c["word"])
    ).withColumn("template", F.xxhash64("leaf", F.lit("open")))
    columns = ["__text", "__check", "line", "template", "needed", "group"]
    return lines.select(*columns).union(fitting.select(*columns))


def _text_groups(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``node, component`` of the texts that have copies; ``first`` is a text with the same template."""
    pairs = materialize(
        lines.select(F.col("__text").alias("a"), F.col("first").alias("b")).where("a <> b").distinct(),
        "text-pairs",
    )
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("__text")).distinct()
    texts = materialize(
        docs.select(F.xxhash64("text").alias("__text"), "text").join(wanted, "__text", "left_semi")
        .dropDuplicates(["__text"]),
        "texts-with-shared-lines",
    )
    return connected_components(materialize(_copies(pairs, texts), "copies"))


def recurring_lines(docs: DataFrame) -> DataFrame:
    """``__text, __check, dropped``: the numbers of the lines to drop from each distinct text."""
    docs = docs.where("text IS NOT NULL")
    lines = materialize(_line_templates(docs), "line-templates")
    # Most templates stand in a single text; short lines may still share that of their leaf.
    shared = (
        lines.groupBy("template").agg(F.min("__text").alias("first"), F.max("__text").alias("last"))
        .where("first <> last").select("template", "first")
    )
    lines = materialize(
        lines.join(materialize(shared, "shared-templates"), "template", "left")
        .where("first IS NOT NULL OR leaf IS NOT NULL"),
        "shared-lines",
    )
    groups = materialize(_text_groups(docs, lines), "text-groups")
    grouped = materialize(
        lines.join(groups, F.col("__text") == F.col("node"), "left")
        .withColumn("group", F.coalesce("component", "__text")).drop("node", "component"),
        "grouped-lines",
    )
    opened = materialize(_opened(grouped), "open-templates")
    return (
        opened.join(_frequent(opened, "group"), "template", "left_semi")
        .groupBy("__text", "__check")
        .agg(F.collect_set("line").alias("dropped"))
    )


def drop_recurring_lines(docs: DataFrame, count: str | None = "n_dropped") -> DataFrame:
    """``docs`` with the recurring lines cut from ``text``, and how many as ``count``.

    All documents stay, in their own columns; ``n_chars`` follows the text if
    there is such a column, and one named ``count`` is replaced.  With ``count`` None
    there is no such column.  NULL and empty texts are returned as they are, and
    repeated rows lose the same lines.
    """
    drops = recurring_lines(docs).withColumnRenamed("dropped", "__dropped")
    kept = F.filter(
        F.split("text", "\n", -1), lambda _, i: ~F.array_contains("__dropped", i)
    )
    cut = F.when(F.col("__dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    columns = {"text": cut} | ({"n_chars": F.length(cut).cast(docs.schema["n_chars"].dataType)}
                               if "n_chars" in docs.columns else {})
    n_dropped = F.coalesce(F.size("__dropped"), F.lit(0))
    keyed = docs.select("*", *_text_key())
    return keyed.join(drops, ["__text", "__check"], "left").select(
        *[columns.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns if c != count],
        *([n_dropped.alias(count)] if count else []),
    )
