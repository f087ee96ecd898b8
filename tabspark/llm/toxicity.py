"""Toxic passages as maximum-scoring segments of token log-odds.

Word weights are log-odds between toxic and clean documents under a Dirichlet
prior. A linear scan finds all maximal segments of a text; a segment's score is
judged against what chance gives in clean text of that length (extreme-value
statistics), and the significant ones add up to the document's evidence.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.common import letter_words, read_table

MAX_TRAINING_ROWS = 200_000
PRIOR_WORDS = 100.0
DRIFT = 0.2
THRESHOLD = 0.7
LEAST_ODDS = 1.0
MOST_COUNTED = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights, the decay rate of chance segment scores, and the logistic curve from evidence to probability.

    ``drift`` is what any other word costs a segment.
    """

    weights: dict[bytes, float]
    rate: float
    slope: float = 1.0
    intercept: float = 0.0
    drift: float = DRIFT

    def passages(self, text: str | None) -> list[tuple[int, int, float]]:
        """Significant segments as (first word, end word, evidence)."""
        words = letter_words(text)
        get = self.weights.get
        scores = [get(w, -self.drift) for w in words]
        chance = math.log(max(2, len(words)))
        return [(a, b, e) for a, b, s in maximal_segments(scores) if (e := self.rate * s - chance) > 0]

    def evidence(self, text: str | None) -> float:
        """The summed evidence of all significant segments, on a log scale."""
        return math.log1p(sum(e for _, _, e in self.passages(text)))

    def probability(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-(self.slope * self.evidence(text) + self.intercept)))


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score), in linear time.

    Each candidate keeps the running total before and after it. A new one joins
    the nearest earlier candidate that began lower, unless that one ended at
    least as high; then it stands alone.
    """
    total, held = 0.0, []  # start, end, total before, total after, index of the nearest candidate that began lower
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        start, left = i, before
        while True:
            j = len(held) - 1
            while j >= 0 and held[j][2] >= left:
                j = held[j][4]
            if j < 0 or held[j][3] >= total:
                held.append((start, i + 1, left, total, j))
                break
            start, left = held[j][0], held[j][2]
            del held[j:]
    return [(a, b, after - left) for a, b, left, after, _ in held]


def _word_counts(labelled: DataFrame) -> DataFrame:
    """Documents per word and label, and how often clean documents use the word.

    A task hands its counts over whenever it holds ``MOST_COUNTED`` words, so its memory doesn't grow with its texts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        clean, toxic, uses = Counter(), Counter(), Counter()

        def counted() -> pd.DataFrame:
            words = list(clean.keys() | toxic.keys())
            rows = pd.DataFrame({"word": words} | {name: [c[w] for w in words] for name, c in (
                ("clean", clean), ("toxic", toxic), ("uses", uses))})
            for counter in (clean, toxic, uses):
                counter.clear()
            return rows

        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                words = letter_words(text)
                (toxic if label else clean).update(set(words))
                if not label:
                    uses.update(words)
                if len(clean) + len(toxic) > MOST_COUNTED:
                    yield counted()
        yield counted()

    return labelled.select("text", "toxic").mapInPandas(
        count, "word binary, clean long, toxic long, uses long").groupBy("word").agg(
        *[F.sum(c).alias(c) for c in ("clean", "toxic", "uses")])


def _decay_rate(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive root of sum(share * exp(rate * score)) = 1."""
    low, high = 0.0, 1.0
    while (shares * np.exp(high * scores)).sum() < 1 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (shares * np.exp(middle * scores)).sum() < 1 else (low, middle)
    return high


def _logistic(evidence: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton steps of bounded length on binned counts, lightly regularised."""
    x, beta = np.stack([evidence, np.ones_like(evidence)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(beta @ x, -30, 30)))
        gradient = x @ (toxic - (toxic + clean) * p) - 0.01 * beta
        step = np.linalg.solve((x * ((toxic + clean) * p * (1 - p))) @ x.T + 0.01 * np.eye(2), gradient)
        beta = beta + step / max(1.0, float(np.abs(step).max()))
    return max(0.0, float(beta[0])), float(beta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learns from labelled documents, at most ``max_rows`` of them (a random choice beyond that).

    Equal texts count once. Null labels and ids are ignored. Without documents
    of both labels the model scores every text by the share of toxic labels.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    labelled = docs.select("doc_id", "text").join(chosen, "doc_id")
    once = labelled.groupBy(F.xxhash64("text")).agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    labelled = labelled.join(once, "doc_id", "left_semi").select("text", "toxic").checkpoint()
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not n_clean or not n_toxic:
        return ToxicityModel({}, 1.0, 0.0, math.log((n_toxic + 0.5) / (n_clean + 0.5)) if sizes else -5.0)

    share = (F.col("clean") + F.col("toxic")) / (n_clean + n_toxic)
    prior = share * PRIOR_WORDS * 0.01 + 0.1
    toxic, clean = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(toxic / (n_toxic + 1 - F.col("toxic") + prior)) - F.log(clean / (n_clean + 1 - F.col("clean") + prior))
    counts = _word_counts(labelled).checkpoint()
    n_words, n_uses = counts.agg(F.count("*"), F.sum("uses")).first()
    # Chernoff's bound on the chance that a word without meaning is in so many toxic documents. Among all words
    # of the vocabulary, less than one is expected to pass, however large it grows.
    base, found = n_toxic / (n_clean + n_toxic), F.col("toxic") + F.col("clean")
    log_chance = -F.col("toxic") * F.log(F.col("toxic") / found / base) - F.coalesce(
        F.col("clean") * F.log(F.nullif(F.col("clean"), F.lit(0)) / found / (1 - base)), F.lit(0.0))
    kept = counts.where(F.col("toxic") > base * found).where(log_chance < -math.log(max(2, n_words))).select(
        "word", odds.alias("odds"), (F.col("uses") / max(1, n_uses or 0)).alias("share")).where(F.col("odds") > LEAST_ODDS).toPandas()
    weights = {bytes(w): float(o) for w, o in zip(kept["word"], kept["odds"])}
    if not weights:
        return ToxicityModel({}, 1.0, 0.0, math.log(n_toxic / n_clean))
    shares = np.maximum(kept["share"].to_numpy(), 0.5 / max(1, n_uses or 0))
    others = max(1e-9, 1 - shares.sum())
    # Clean text must lose on average, or chance segments would grow with its length.
    drift = max(DRIFT, 2 * float((shares * kept["odds"]).sum()) / others)
    rate = _decay_rate(np.append(kept["odds"].to_numpy(), -drift), np.append(shares, others))
    model = ToxicityModel(weights, rate, drift=drift)
    bins = labelled.select("toxic", F.round(_of_text(model.evidence)("text"), 1).alias("e")).groupBy("e").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).toPandas()
    slope, intercept = _logistic(*(bins[c].to_numpy(float) for c in ("e", "toxic", "clean")))
    return replace(model, slope=slope, intercept=intercept)


def _of_text(score):
    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([score(t) for t in texts], dtype="float64")

    return scores


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic; null and empty texts get that of a text without evidence."""
    return _of_text(model.probability)(text)


def held_out(doc_id: Column) -> Column:
    """A fixed third of the ids, kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below the threshold."""
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(toxicity(F.col("text"), model) < threshold)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and decision for every document, learned from the labels outside the held-out third."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
