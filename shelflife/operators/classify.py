"""Assigning a food type to every product from its name.

Training uses the cleaned rows whose food type is one of the four labels.
A product that has labelled rows gets its most frequent label.  A product
never labelled is scored by a multinomial naive Bayes model over the words of
its name, with Laplace smoothing, trained on the labelled products' words.

Everything is DataFrame aggregation and joins keyed by word or product:
word-label counts are summed map-side, scoring joins each product's words
with the per-word log-likelihoods, and the four labels are expanded from a
literal array rather than joined in.  Only per-label figures (four
rows) and the vocabulary size reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife import schema as S
from shelflife.session import checkpoint_root

# Word characters in product names: letters, digits and '%' (as in "2% milk").
WORD_SPLIT = r"[^\p{L}\p{N}%]+"
SMOOTHING = 1.0


def name_words(c: str | Column) -> Column:
    """Distinct lower-case words of a product name."""
    col = F.col(c) if isinstance(c, str) else c
    return F.array_distinct(F.filter(F.split(F.lower(col), WORD_SPLIT), lambda w: F.length(w) > 0))


def _labels_array(labels: Sequence[str]) -> Column:
    return F.array(*[F.lit(x) for x in labels])


def predict_food_type(
    cleaned: DataFrame,
    labels: Sequence[str] = S.FOOD_TYPE_LABELS,
    product: str = S.FOOD_DETAIL,
    label: str = S.FOOD_TYPE,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """One row per distinct non-NULL product with ``predicted_food_type``, always one of ``labels``."""
    checkpoint_root(cleaned.sparkSession)
    # Rows per (product, label), with unlabelled rows under a NULL label: one
    # small table that every later step reads.  It is checkpointed once, so the
    # raw rows are scanned and cleaned once however many steps read it.
    by_product = (
        cleaned.where(F.col(product).isNotNull())
        .groupBy(product, F.when(F.col(label).isin(*labels), F.col(label)).alias(label))
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint(eager=True)
    )
    products = by_product.select(product).distinct()
    per_label = by_product.where(F.col(label).isNotNull())

    # Most frequent label of each labelled product (ties go to the greater label name).
    majority = per_label.groupBy(product).agg(
        F.max_by(label, F.struct("n", label)).alias("majority")
    )

    # Naive Bayes over words: counts of (word, label), weighted by labelled rows.
    word_label = (
        per_label.select(F.explode(name_words(product)).alias("word"), label, "n")
        .groupBy("word", label)
        .agg(F.sum("n").alias("wn"))
    )
    vocabulary = word_label.select("word").distinct()
    # Per-label figures: one row per label, so at most len(labels) rows reach the driver.
    spark = cleaned.sparkSession
    vocab_size = vocabulary.count()
    per_label_words = word_label.groupBy(label).agg(F.sum("wn").alias("words"))
    figures = (
        per_label.groupBy(label).agg(F.sum("n").alias("rows"))
        .join(per_label_words, label, "left")
        .collect()
    )
    total_rows = sum(r["rows"] for r in figures)
    label_stats = spark.createDataFrame(
        [
            (
                r[label],
                math.log(r["rows"] / total_rows),
                float((r["words"] or 0) + smoothing * vocab_size),
            )
            for r in figures
        ],
        f"{label} string, log_prior double, denominator double",
    )
    word_scores = (
        vocabulary.select("word", F.explode(_labels_array(labels)).alias(label))
        .join(word_label, ["word", label], "left")
        .join(F.broadcast(label_stats), label)
        .select(
            "word",
            label,
            F.log((F.coalesce(F.col("wn"), F.lit(0)) + F.lit(smoothing)) / F.col("denominator")).alias("log_lik"),
        )
    )
    product_words = products.select(product, F.explode(name_words(product)).alias("word"))
    evidence = (
        product_words.join(word_scores, "word")
        .groupBy(product, label)
        .agg(F.sum("log_lik").alias("log_lik"))
    )
    # Every vocabulary word carries a smoothed score for all labels, so a product
    # with any known word has evidence for every label; a product with none
    # falls back to the most frequent label overall.
    bayes = (
        evidence.join(F.broadcast(label_stats.select(label, "log_prior")), label)
        .groupBy(product)
        .agg(F.max_by(label, F.struct(F.col("log_lik") + F.col("log_prior"), F.col(label))).alias("bayes"))
    )
    commonest = max(figures, key=lambda r: (r["rows"], r[label]))[label] if figures else labels[0]
    return (
        products.join(majority, product, "left")
        .join(bayes, product, "left")
        .select(
            product,
            F.coalesce("majority", "bayes", F.lit(commonest)).alias("predicted_food_type"),
        )
    )
