"""Food-type prediction: every product gets one of the four labels, matching its labels when known."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelflife import schema as S
from shelflife.operators import classify as CL
from shelflife.operators import cleaning as C
from shelflife.sources import tables as T

from .conftest import tables_dir


def _cleaned(spark, scale="sf0.01"):
    return C.clean_items(T.read_table(spark, tables_dir(scale), "discarded_items"))


def test_every_product_gets_a_label_and_known_products_keep_their_majority(spark):
    cleaned = _cleaned(spark)
    pred = {r.food_detail: r.predicted_food_type for r in CL.predict_food_type(cleaned).collect()}
    products = {r[0] for r in cleaned.where(F.col(S.FOOD_DETAIL).isNotNull()).select(S.FOOD_DETAIL).distinct().collect()}
    assert set(pred) == products
    assert set(pred.values()) <= set(S.FOOD_TYPE_LABELS)
    counts: dict[str, dict[str, int]] = {}
    for r in (
        cleaned.where(F.col(S.FOOD_TYPE).isin(*S.FOOD_TYPE_LABELS) & F.col(S.FOOD_DETAIL).isNotNull())
        .groupBy(S.FOOD_DETAIL, S.FOOD_TYPE)
        .count()
        .collect()
    ):
        counts.setdefault(r[0], {})[r[1]] = r[2]
    eligible = [p for p, c in counts.items() if sum(c.values()) >= 5]
    hits = sum(1 for p in eligible if counts[p].get(pred[p], 0) == max(counts[p].values()))
    assert hits >= 0.95 * len(eligible)


def test_word_model_generalises_to_products_it_never_saw(spark):
    cleaned = _cleaned(spark)
    held = (F.abs(F.hash(S.FOOD_DETAIL)) % 5) == 0
    truth = (
        cleaned.where(held & F.col(S.FOOD_TYPE).isin(*S.FOOD_TYPE_LABELS))
        .groupBy(S.FOOD_DETAIL)
        .agg(F.mode(S.FOOD_TYPE).alias("truth"))
    )
    training = cleaned.withColumn(
        S.FOOD_TYPE, F.when(held, F.lit(None).cast("string")).otherwise(F.col(S.FOOD_TYPE))
    )
    joined = truth.join(CL.predict_food_type(training), S.FOOD_DETAIL)
    accuracy = joined.agg(F.avg((F.col("truth") == F.col("predicted_food_type")).cast("double"))).first()[0]
    assert joined.count() > 50 and accuracy >= 0.85


def test_prediction_does_not_depend_on_row_order(spark):
    cleaned = _cleaned(spark, "sf0.001")
    a = sorted(map(tuple, CL.predict_food_type(cleaned).collect()))
    b = sorted(map(tuple, CL.predict_food_type(cleaned.repartition(7).orderBy(F.rand(3))).collect()))
    assert a == b
