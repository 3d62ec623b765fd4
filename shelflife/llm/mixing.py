"""Mix the sources of a corpus to target weights by repeating documents.

The tokens of each source are added up, a water-filling rule turns the source
weights into a target per source, and target / size is the source's repetition
rate.  A document is taken floor(rate) times, plus one more time with
probability equal to the fraction; the chance is a hash of the document, so a
rerun takes the same copies.

Everything is built-in column work.  The corpus is reduced to one row per
source before any ranking, and the targets are found from sums over that
table, so a source that holds most rows costs no more than the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.llm.common import materialize
from shelflife.operators.ranking import with_positions

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of non-white-space characters; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _targets(sources: DataFrame, share: float, max_rate: float) -> DataFrame:
    """Add ``target``: tokens in proportion to ``weight``, at most ``max_rate`` times the size.

    What a source cannot take is shared among the rest by weight, until no
    source is above its limit.  That fixes one level L with
    target = min(max_rate * size, L * weight); each pass over the sources finds
    the ones at their limit and raises L for the others.
    """
    limit = max_rate * F.col("source_size")
    total = None
    level = 0.0
    while True:
        full = limit <= F.lit(level) * F.col("weight")
        row = sources.agg(
            F.sum("source_size").alias("size"),
            F.sum(F.when(full, limit).otherwise(0.0)).alias("full"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        total = share * (row["size"] or 0)
        if not row["open"]:
            break
        raised = (total - row["full"]) / row["open"]
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sources.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")))


def _extra(key: Column, seed: Column, rate: Column) -> Column:
    """1 with the probability of the rate's fraction, as the hash of key and seed decides."""
    chance = F.pmod(F.xxhash64(key, seed), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return (chance < rate - F.floor(rate)).cast("long")


def plan_mix(
    sizes: DataFrame,
    weights: Sequence[float] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    max_rate: float = 2.0,
    seeds: int = 32,
) -> DataFrame:
    """One row per source: ``source, source_size, target, rate, seed``.

    ``sizes`` has the columns ``source``, ``size`` and ``key`` (a hash that
    tells documents apart).  Sources take the weights in turn, in code-point
    order with NULL last.  Of ``seeds`` possible seeds, each source gets the
    one whose copies come nearest its target, which matters for sources with
    few or very uneven documents.  An empty table gives an empty plan; sources
    without a word have target and rate 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_positions(totals, [F.col("source").asc_nulls_last()])
    turn = F.array(*[F.lit(float(w)) for w in weights])
    sources = materialize(
        ranked.select(
            "source",
            "source_size",
            F.get(turn, ((F.col("position") - 1) % len(weights)).cast("int")).alias("weight"),
        ),
        "mix-sources",
    )
    planned = _targets(sources, share, max_rate).select(
        "source",
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
        .otherwise(0.0)
        .alias("rate"),
    )
    s, p = sizes.alias("s"), planned.alias("p")
    taken = [
        F.sum(F.col("size") * (F.floor("rate") + _extra(F.col("key"), F.lit(i), F.col("rate"))))
        for i in range(seeds)
    ]
    tried = (
        s.join(p, F.col("s.source").eqNullSafe(F.col("p.source")))
        .groupBy("p.source", "p.source_size", "p.target", "p.rate")
        .agg(F.array(*taken).alias("taken"))
    )
    misses = F.transform("taken", lambda t: F.abs(t - F.col("target")))
    return materialize(
        tried.select(
            "source",
            "source_size",
            "target",
            "rate",
            (F.array_position(misses, F.array_min(misses)) - 1).cast("int").alias("seed"),
        ),
        "mix-plan",
    )


def with_copies(docs: DataFrame, plan: DataFrame, key: Column) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``: how often the mix takes each document."""
    plan = plan.select(
        F.col("source").alias("__source"), "source_size", "target", "rate", "seed"
    )
    return (
        docs.join(plan, F.col("source").eqNullSafe(F.col("__source")), "left")
        .withColumn(
            "copies", F.floor("rate").cast("long") + _extra(key, F.col("seed"), F.col("rate"))
        )
        .drop("__source", "rate", "seed")
    )


def document_key() -> Column:
    """Tells documents apart: the id and the whole text, so NULL or repeated ids do no harm."""
    return F.xxhash64("doc_id", "text")


def mixed_sizes(docs: DataFrame, **options) -> DataFrame:
    """Per document: ``doc_id, source, size, source_size, target, copies, taken``.

    ``taken`` is the number of words the mix takes from the document, repeats
    counted.  Rows with NULL or empty text have size 0 and take nothing;
    repeated rows are decided alike; other columns of ``docs`` are ignored.
    """
    sizes = materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                    document_key().alias("key")),
        "mix-sizes",
    )
    return with_copies(sizes, plan_mix(sizes, **options), F.col("key")).select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, same columns as ``docs``."""
    sizes = materialize(
        docs.select("source", word_count(F.col("text")).alias("size"), document_key().alias("key")),
        "mix-sizes",
    )
    plan = plan_mix(sizes, **options).select(
        F.col("source").alias("__source"), F.col("rate").alias("__rate"),
        F.col("seed").alias("__seed"),
    )
    copies = F.floor("__rate").cast("int") + _extra(
        document_key(), F.col("__seed"), F.col("__rate")
    ).cast("int")
    return (
        docs.join(plan, F.col("source").eqNullSafe(F.col("__source")))
        .withColumn("__copy", F.explode(F.array_repeat(F.lit(0), copies)))
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
