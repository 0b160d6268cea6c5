"""A toxicity classifier trained by weak supervision.

Voters are words and word stems found more often in toxic documents, and patterns. Each
votes by being present. A generative model with a hidden toxic or clean state
estimates how often each voter is present in either state, and how voters depend
on each other beyond it; voters that repeat one another have one vote together. A
linear classifier is then trained on the model's posterior labels and scores
every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import stored, table

STEMS = range(4, 9)
WORD = re.compile(r"[^\W\d_]+")
# Neighbouring letters of scripts that put no spaces between words: Thai to Burmese, Khmer,
# kana and ideographs.
PAIR = re.compile(r"(?=([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]{2}))")
PATTERNS = {
    "!shouting": re.compile(r"[!?]{3}"),
    "!masked": re.compile(r"[^\W\d_][*#@$]{2,}[^\W\d_]"),
    "!capitals": re.compile(r"\b[A-Z]{4,}\W+[A-Z]{4,}\b"),
}


def text_features(text: str | None) -> set[str]:
    """What a text shows of words, lower-cased, and of patterns.

    A word counts by its stems, the first four to eight letters; a shorter or
    longer one also as a whole, with an equals sign behind it. Where words have no
    spaces between them, each two neighbouring letters count.
    """
    text = text or ""
    lower = text.lower()
    words = set(WORD.findall(lower))
    found = {word[:n] for word in words for n in range(STEMS[0], min(len(word), STEMS[-1]) + 1)}
    found.update(word + "=" for word in words if len(word) not in STEMS)
    if not lower.isascii():
        found.update(PAIR.findall(lower))
    found.update(name for name, pattern in PATTERNS.items() if pattern.search(text))
    return found


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        total = self.bias + sum(self.weights[f] for f in text_features(text) & self.weights.keys())
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def _dependent(related: np.ndarray) -> list[np.ndarray]:
    """Groups of voters linked by ``related`` pairs."""
    group = np.arange(len(related))
    while True:
        new = np.where(related, group[None, :], len(related)).min(axis=1)
        if (new == group).all():
            return [np.flatnonzero(group == g) for g in np.unique(group)]
        group = new


def label_posteriors(votes: np.ndarray, start: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each document is toxic, from a (documents x voters) 0/1 array.

    Expectation-maximisation from the posteriors ``start``. A voter that is
    absent abstains; that all are absent counts as one more vote. Voters that
    correlate by more than 0.3 within a state depend on each other: together
    they have one vote, that of the most telling one present.
    """
    posterior = start.astype(float)
    votes = np.column_stack([votes, ~votes.any(axis=1)]).astype(float)
    for _ in range(rounds):
        present, spread = [], 0.0
        for p in (posterior, 1 - posterior):
            rate = (p @ votes + 0.5) / (p.sum() + 1)
            off = (votes - rate) * np.sqrt(p)[:, None]
            spread = spread + off.T @ off
            present.append(rate)
        scale = np.sqrt(np.maximum(np.diag(spread), 1e-9))
        related = spread / np.outer(scale, scale) > 0.3
        np.fill_diagonal(related, True)
        telling = votes * np.log(present[0] / present[1])
        odds = sum(telling[np.arange(len(votes)), g[np.abs(telling[:, g]).argmax(axis=1)]]
                   for g in _dependent(related))
        prior = (posterior.sum() + 1) / (len(posterior) + 2)
        new = 1 / (1 + np.exp(-np.clip(odds + np.log(prior / (1 - prior)), -500, 500)))
        if np.abs(new - posterior).max(initial=0) < 1e-4:
            return new
        posterior = new
    return posterior


def fit_linear(features: np.ndarray, target: np.ndarray, penalty: float = 1e-5,
               rounds: int = 25) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton's method: weights and bias.

    Both states count alike, so that rare toxic documents are not outvoted.
    """
    x = np.column_stack([features, np.ones(len(features))]).astype(float)
    share = np.clip(target.mean(), 1e-6, 1 - 1e-6)
    weight = (target / share + (1 - target) / (1 - share)) / len(x)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-9
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        slope = x.T @ (weight * (p - target)) + ridge * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        w = w - step * min(1.0, 5 / np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def copied_features(found: np.ndarray, names: list[str]) -> np.ndarray:
    """Marks features that only come from copies of a few documents.

    They stand beside the same unrelated words every time: at least three with
    another beginning correlate with them by more than 0.6.
    """
    if len(names) < 2:
        return np.zeros(len(names), dtype=bool)
    off = found - found.mean(axis=0)
    off /= np.maximum(np.sqrt((off * off).sum(axis=0)), 1e-6)
    starts = np.array([n[:STEMS[0]] for n in names])
    return (((off.T @ off) > 0.6) & (starts[:, None] != starts[None, :])).sum(axis=1) >= 3


def train_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 10_000,
                   max_features: int = 1024, max_voters: int = 256) -> ToxicityModel:
    """Learn from the labelled documents.

    ``labels`` needs doc_id and toxic (0, 1; NULLs are passed over). Of more than
    about ``max_documents`` labelled rows a fixed pseudo-random share is used. The
    model has at most ``max_features`` features, those that tell the two states
    apart best, and of these at most ``max_voters`` voters.
    Without toxic examples every text scores low.
    """
    labels = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic")
    share = min(1.0, max_documents / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    read = F.pandas_udf(lambda s: s.map(lambda t: sorted(text_features(t))), "array<string>")
    # The chosen labels are bounded by max_documents.
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                    .select("toxic", read("text").alias("features")).distinct(), "toxicity-sample")
    sizes = sample.agg(F.count_if(F.expr("toxic = 1")), F.count_if(F.expr("toxic = 0"))).first()
    toxic, clean = (max(1, n or 0) for n in sizes)
    counts = (sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
              .agg(F.count_if(F.expr("toxic = 1")).alias("t"), F.count_if(F.expr("toxic = 0")).alias("c")))
    rate = (F.col("t") + F.col("c")) / float(toxic + clean)
    gap = ((F.col("t") / toxic - F.col("c") / clean)
           / F.sqrt(rate * (1 - rate) * (1 / toxic + 1 / clean) + 1e-12))
    best = (counts.where("t + c >= 5").withColumn("gap", gap).where(F.abs("gap") > 4)
            .orderBy(F.desc(F.abs("gap")), "feature").limit(max_features).collect())
    # A whole word adds nothing where a stem of it, found in more documents, tells as well.
    stems = {r["feature"] for r in best}
    best = [r for r in best if not r["feature"].endswith("=")
            or stems.isdisjoint(r["feature"][:n] for n in STEMS if n < len(r["feature"]))]
    names = [r["feature"] for r in best]
    rows = sample.select(F.array_intersect("features", F.lit(names) if names else F.array())
                         .alias("features")).toPandas()
    place = {name: i for i, name in enumerate(names)}
    found = np.zeros((len(rows), len(names)), dtype=np.float32)
    for i, features in enumerate(rows["features"]):
        found[i, [place[f] for f in features]] = 1
    usable = ~copied_features(found, names)
    # A voter speaks for toxicity: at least ten times as frequent there, and clearly not by
    # chance. A stem gives way to a longer one found in nine tenths of its toxic documents.
    often = {r["feature"]: r["t"] for r in best}
    longer = {f[:n] for f, t in often.items() for n in range(STEMS[0], len(f))
              if t >= 0.9 * often.get(f[:n], np.inf)}
    voters = [i for i, r in enumerate(best) if usable[i] and r["gap"] > 6 and r["feature"] not in longer
              and r["t"] / toxic > 10 * r["c"] / clean][:max_voters]
    if not voters:
        return ToxicityModel({}, -4.0)
    votes = found[:, voters]
    start = np.where(votes.any(axis=1), 0.99, 0.01)
    weights, bias = fit_linear(found[:, usable], label_posteriors(votes, start))
    return ToxicityModel(dict(zip(np.array(names)[usable].tolist(), map(float, weights))), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """Score of a text column from 0 to 1; NULL and empty texts have the score of no evidence."""
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(model.score, na_action=None).astype(float)
    score.__annotations__ = {}
    return F.pandas_udf(score, "double", F.PandasUDFType.SCALAR_ITER)(docs[text])


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, never used for training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every document by a model trained on labels that are not held out.

    Adds score and predicted (1 from 0.5) to the columns of ``docs``; these
    replace columns of the same names.
    """
    model = train_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return (docs.withColumn("score", score_toxicity(docs, model))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity_scores(docs, table(spark, data_dir, "labels")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
