"""Toxicity scores from a classifier that is taught to ignore which group a text mentions.

Each labelled text that names a group is paired with a copy that names another group instead. Training penalises
the difference between the two scores, so a group's name alone, common as it may be among toxic texts, hardly counts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polytab.llm.text import stored

#: Labelled texts that the classifier is fitted to, at most.
SAMPLE_ROWS = 12_000
#: Features that it may use, at most: those whose share among toxic texts differs most clearly.
MAX_FEATURES = 20_000
MIN_TEXTS = 3
PREFIXES = (4, 5, 6)
WORD = re.compile(r"\w+")

#: Names of groups; those of one line stand in for each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives"), ("disabled", "blind", "deaf"), ("old", "young"),
)


def features(words: set[str]) -> set[str]:
    """Whole words, as ``=word``, and beginnings of words, which catch inflected forms."""
    return {"=" + w for w in words}.union(*({w[:n] for w in words if len(w) >= n} for n in PREFIXES))


def words_of_text(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def swapped(words: set[str], terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> set[str]:
    """The words with each group's name replaced by the next one of its line."""
    other = {t: line[(i + 1) % len(line)] for line in terms for i, t in enumerate(line)}
    return {other.get(w, w) for w in words}


@dataclass
class Model:
    """Logistic regression on the presence of features."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        found = features(words_of_text(text)) & self.weights.keys()
        return float(1 / (1 + np.exp(-self.bias - sum(map(self.weights.__getitem__, sorted(found))))))


def _fit(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, changes: tuple[np.ndarray, ...], n_features: int,
         fairness: float, ridge: float = 1e-3, steps: int = 600) -> tuple[np.ndarray, float]:
    """Weights and bias by accelerated gradient descent, both labels counting alike.

    ``changes`` has row, column and sign of what swapping alters.
    """
    n, w, bias = len(labels), np.zeros(n_features), 0.0
    ahead, ahead_bias = w, bias
    pair, pair_column, sign = changes
    even = np.where(labels > 0, 0.5 / max(labels.mean(), 1 / n), 0.5 / max(1 - labels.mean(), 1 / n))
    reach = 0.25 * (even * (np.bincount(rows, minlength=n) + 1)).mean() + ridge
    if len(pair):
        reach += fairness * np.bincount(pair).max()
    for step in range(steps):
        z = np.bincount(rows, ahead[columns], n) + ahead_bias
        error = (1 / (1 + np.exp(-z)) - labels) * even / n
        slope = np.bincount(columns, error[rows], n_features) + ridge * ahead
        if len(pair):
            moved = np.bincount(pair, sign * ahead[pair_column])
            slope += fairness * np.bincount(pair_column, sign * moved[pair], n_features) / (pair.max() + 1)
        new, new_bias = ahead - slope / reach, ahead_bias - error.sum() / reach
        push = step / (step + 3)
        ahead, ahead_bias = new + push * (new - w), new_bias + push * (new_bias - bias)
        w, bias = new, new_bias
    return w, bias


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", fairness: float = 1.0,
          terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> Model:
    """Fit a model to texts labelled 0 or 1; the caller bounds their number, see ``SAMPLE_ROWS``.

    Rows with a null label are ignored. With no labelled rows every text scores 0.5.
    """
    def explode(batches):
        for batch in batches:
            for row, text, label in zip(*(batch[c].to_pylist() for c in ("row", "text", "label"))):
                words = words_of_text(text)
                own, other = features(words), features(swapped(words, terms))
                found = sorted(own | other)
                yield pa.record_batch({
                    "row": pa.array([row] * len(found), pa.int64()), "feature": pa.array(found, pa.string()),
                    "label": pa.array([label] * len(found), pa.int32()),
                    "own": pa.array([f in own for f in found], pa.bool_()).cast(pa.int32()),
                    "change": pa.array([(f in own) - (f in other) for f in found], pa.int32())})

    texts = labelled.select(F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"),
                            F.col(label_col).cast("int").alias("label")).where("label IS NOT NULL")
    found = stored(texts.mapInArrow(explode, "row long, feature string, label int, own int, change int"), "toxic-features")
    n, toxic = found.groupBy("row").agg(F.max("label").alias("label")).agg(F.count("label"), F.sum("label")).first()
    if not n:
        return Model({}, 0.0)
    share = F.col("toxic") / max(toxic, 1) - (F.col("n") - F.col("toxic")) / max(n - toxic, 1)
    chosen = (found.groupBy("feature").agg(F.sum("own").alias("n"), F.sum(F.col("own") * F.col("label")).alias("toxic"))
              .where(F.col("n") >= MIN_TEXTS)
              .orderBy(F.desc(F.abs(share) / F.sqrt(F.col("n"))), "feature").limit(MAX_FEATURES).select("feature"))
    names = sorted(r[0] for r in chosen.collect())
    columns = found.sparkSession.createDataFrame(list(enumerate(names)), "place int, feature string")

    def places(condition: str):
        return F.sort_array(F.collect_list(F.when(F.expr(condition), F.col("place"))))

    # one row per text, so that a single task can hold the sample and the driver only gets the weights
    rows = (found.join(F.broadcast(columns), "feature", "left").groupBy("row")
            .agg(F.max("label").alias("label"), places("own > 0").alias("own"), places("change > 0").alias("lost"),
                 places("change < 0").alias("gained")))

    def fit(batches):
        table = pa.Table.from_batches(batches).sort_by("row")
        own, lost, gained = (_entries(table[c].combine_chunks()) for c in ("own", "lost", "gained"))
        altered, places = (np.concatenate(x) for x in zip(lost, gained))
        pairs = np.unique(altered, return_inverse=True)[1]
        sign = np.repeat([1, -1], [len(lost[0]), len(gained[0])])
        weights, bias = _fit(*own, table["label"].to_numpy(), (pairs, places, sign), len(names), fairness)
        yield pa.record_batch({"place": np.arange(-1, len(names), dtype=np.int32), "weight": np.append(bias, weights)})

    weights = {r["place"]: r["weight"] for r in rows.repartition(1).mapInArrow(fit, "place int, weight double").collect()}
    return Model({f: weights[i] for i, f in enumerate(names) if abs(weights[i]) > 1e-4}, weights[-1])


def _entries(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row number and value of every element of a column of lists."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists), dtype=np.int32), lengths), lists.flatten().to_numpy()


def bounded_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text, label`` of up to ``rows`` labelled documents, chosen by the hash of their id."""
    chosen = (labels.select(F.col(id_col), F.col(label_col)).where(F.col(label_col).isNotNull()).distinct()
              .orderBy(F.xxhash64(id_col), id_col, label_col).limit(rows))
    return docs.select(F.col(id_col), F.col(text_col)).join(F.broadcast(chosen), id_col).select(text_col, label_col)


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score, predicted`` for every row: the higher the score (0 to 1), the likelier is label 1.

    Only the text counts. A null or empty text gets the score of a text without any known word.
    """
    def batches(rows):
        for batch in rows:
            scores = np.array([model.score(t) for t in batch["text"].to_pylist()], np.float64)
            yield pa.record_batch({id_col: batch[id_col], "score": scores, "predicted": (scores >= 0.5).astype(np.int32)})

    docs = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    return docs.mapInArrow(batches, f"`{id_col}` {docs.schema[0].dataType.simpleString()}, score double, predicted int")
