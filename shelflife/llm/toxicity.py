"""Toxicity scores by weak supervision.

Voters are words (a lexicon) and word beginnings (patterns) that occur mostly in
toxic documents.  A generative label model treats a document's toxicity as
hidden: it estimates, by expectation maximisation, how often each voter fires
in toxic and in clean documents, and how voters depend on each other, so that
several forms of one hint do not count as independent evidence.  A linear
classifier is then trained on the posterior labels and scores every document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.common import materialize
from shelflife.workers import ship_package_code

SAMPLE_DOCUMENTS = 20_000
MAX_VOTERS = 400
#: Least log ratio of a hint's rates in toxic and clean documents, times the root of its count.
MIN_STRENGTH = 8.0
LABEL_ACCURACY = 0.95
PREFIX_LENGTHS = (6, 8)
_WORD = re.compile(r"[^\W\d_]+")


def hints(text: str) -> set[str]:
    """The distinct words of a text, and their beginnings marked with ``*``."""
    words = set(_WORD.findall(text.lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in PREFIX_LENGTHS))


@dataclass
class Classifier:
    """A linear model over voters; with none, every document is clean."""

    weights: dict[str, float]
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic; NULL counts as empty."""
        whole = {w: x for w, x in self.weights.items() if not w.endswith("*")}
        starts = {w[:-1]: x for w, x in self.weights.items() if w.endswith("*")}
        lengths = sorted({len(w) for w in starts})
        out = np.full(len(texts), self.bias)
        for k, text in enumerate(texts):
            words = set(_WORD.findall((text or "").lower()))
            out[k] += sum(whole[w] for w in words & whole.keys())
            for n in lengths:
                met = {w[:n] for w in words if len(w) > n} & starts.keys()
                out[k] += sum(starts[w] for w in met)
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def label_model(votes: np.ndarray, toxic: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Posterior probability of being toxic for each row of 0/1 votes.

    The labels ``toxic`` are one more voter, of fixed accuracy.  The others' rates start from the labels and are re-estimated from
    the posteriors.  A voter's evidence is divided by its summed correlation with
    the others within the classes, itself included.  Correlations and the share
    of toxic documents are taken from the first, labelled, state: re-estimated,
    they would let a shrinking class explain its own voters away.
    """
    belief = toxic.astype(float)
    prior = np.clip(belief.mean(), 1e-4, 1 - 1e-4)
    said = np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY))
    start = np.log(prior / (1 - prior)) + np.where(toxic, said, -said)
    weight = None
    for _ in range(rounds):
        # One assumed extra document per class keeps rates seen in few documents modest.
        fired = (belief @ votes + 0.1) / (belief.sum() + 1)
        false = ((1 - belief) @ votes + 0.1) / ((1 - belief).sum() + 1)
        if weight is None:
            rest = votes - np.where(toxic[:, None], fired, false)
            covariance = rest.T @ rest / len(votes)
            scale = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
            together = np.clip(covariance / np.outer(scale, scale), 0, 1)
            np.fill_diagonal(together, 1)
            weight = 1 / np.where(together > 0.2, together, 0).sum(axis=1)
        on = weight * np.log(fired / false)
        off = weight * np.log((1 - fired) / (1 - false))
        evidence = start + votes @ on + (1 - votes) @ off
        belief = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
    return belief


def fit_linear(votes: np.ndarray, target: np.ndarray, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by accelerated gradient steps, slightly regularised."""
    x = np.hstack([votes, np.ones((len(votes), 1))]).astype(float)
    weights = ahead = np.zeros(x.shape[1])
    rate = 4 * len(x) / max(1.0, float(np.linalg.norm(x, 2)) ** 2)
    for step in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        moved = ahead - rate * (x.T @ (p - target) / len(x) + 1e-5 * ahead)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights[:-1], float(weights[-1])


def train(labelled: DataFrame, max_documents: int = SAMPLE_DOCUMENTS,
          max_voters: int = MAX_VOTERS) -> Classifier:
    """A classifier from ``text, toxic`` rows, at most about ``max_documents`` of them.

    Rows with a NULL in either column are left out.  Without toxic rows the
    classifier finds nothing toxic.
    """
    ship_package_code()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            by = {y: Counter() for y in (0, 1)}
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                by[int(toxic)].update(hints(text))
            rows = [(h, n, by[0][h]) for h, n in by[1].items()]
            rows += [(h, 0, n) for h, n in by[0].items() if h not in by[1]]
            yield pd.DataFrame(rows, columns=["hint", "toxic", "clean"])

    known = materialize(labelled.select("text", "toxic").dropna(), "labelled")
    sizes = dict(known.groupBy(F.col("toxic") > 0).count().collect())
    clean, bad = sizes.get(False, 0), sizes.get(True, 0)
    if not bad:
        return Classifier({}, -4.0)
    lift = F.log((F.col("toxic") + 0.1) / (bad + 1.0)) - F.log((F.col("clean") + 0.1) / (clean + 1.0))
    strength = lift * F.sqrt("toxic")
    voters = [
        row["hint"] for row in
        known.mapInPandas(count, "hint string, toxic long, clean long")
        .groupBy("hint").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= 3) & (lift > 2) & (strength > MIN_STRENGTH))
        .orderBy(strength.desc(), "hint").limit(max_voters).collect()
    ]
    place = {v: k for k, v in enumerate(voters)}

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fired = [sorted(place[h] for h in hints(t) & place.keys()) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"].astype("int64"), "fired": fired})

    rows = known.mapInPandas(vote, "toxic long, fired array<int>").toPandas()
    votes = np.zeros((len(rows), len(voters)), dtype="float32")
    for k, fired in enumerate(rows["fired"]):
        votes[k, fired] = 1
    weights, bias = fit_linear(votes, label_model(votes, rows["toxic"].to_numpy() > 0))
    return Classifier(dict(zip(voters, weights.tolist(), strict=True)), bias)


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id, score`` for every row; NULL and empty texts get the score of a text without hints."""
    ship_package_code()

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "score": classifier.scores(list(batch["text"]))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(rate, f"doc_id {kind}, score double")
