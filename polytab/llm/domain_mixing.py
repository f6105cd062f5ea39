"""Mixing documents to target weights of domains, with soft membership.

A classifier fitted to labelled documents gives each document a probability for every domain. Each document then
gets a nonnegative rate, the number of times it is to be used on average, so that the expected tokens of each domain
meet the targets. The rates are fitted by least squares with projected gradient steps: all start at 1, and each step
moves every document's rate against the gradient of the squared misfit, then back to 0 if it fell below. Domains differ
in size by orders of magnitude, so their misfits are weighed by how freely the documents can still change them. A step
needs a few sums over all documents; the rates themselves are a column expression and never leave the executors.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polytab.llm.text import stored, words_of

#: Labelled documents that the classifier is fitted to, at most.
SAMPLE_ROWS = 10_000
N_FEATURES = 1 << 14
#: Rates are found once each domain is within this part of its target.
TOLERANCE = 0.001
#: No document is used more often than this on average.
MAX_RATE = 100.0
MAX_STEPS = 60
#: Steps are halved until they lessen the misfit; once they'd be shorter than this, the fit is over.
SHORTEST = 1e-3
#: Keeps domains that hardly any document can change from taking over the step, as a part of their squared target.
DAMPING = 1e-4


def _tokens(text: Column) -> Column:
    """Lower-case words, with punctuation that ends a word as a token of its own."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+|(?<=[\p{L}\p{N}])(?=[^\p{L}\p{N}\s])")


def fit_domains(docs: DataFrame, labelled: DataFrame, domains: list[str], id_col: str = "doc_id",
                text_col: str = "text", rows: int = SAMPLE_ROWS) -> PipelineModel:
    """Domain classifier from up to ``rows`` labelled documents (``id_col, domain``), chosen by the hash of their id."""
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    chosen = (labelled.select(id_col, number.cast("double").alias("label")).where("label >= 0").distinct()
              .orderBy(F.xxhash64(id_col), id_col, "label").limit(rows))
    texts = (docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
             .select("label", _tokens(F.col(text_col)).alias("tokens")))
    return Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=N_FEATURES, binary=True),
        LogisticRegression(family="multinomial", regParam=0.01, maxIter=30),
    ]).fit(stored(texts, "domain-sample"))


def domain_shares(docs: DataFrame, model: PipelineModel, n_domains: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``id_col, n_tokens, p0, p1, ...`` for every row; tokens are words."""
    scored = model.transform(docs.select(F.col(id_col), F.size(words_of(F.col(text_col))).cast("long").alias("n_tokens"),
                                         _tokens(F.col(text_col)).alias("tokens")))
    share = vector_to_array("probability")
    known = model.stages[-1].numClasses
    return (scored.select(id_col, "n_tokens", share.alias("share"))
            .select(id_col, "n_tokens", *[(F.col("share")[i] if i < known else F.lit(0.0)).alias(f"p{i}")
                                          for i in range(n_domains)]))


def solve_rates(shares: DataFrame, targets: list[float], max_rate: float = MAX_RATE) -> tuple[Column, list[float]]:
    """Rate of each row, as a column over ``p0, p1, ...``, and the domains' shares of all tokens that it leads to.

    Each domain ends within ``TOLERANCE`` of its target. Only if no rates up to ``max_rate`` can do that, as when hardly any
    document belongs to a wanted domain, do they end where steps bring the domains no closer. A domain that no document
    belongs to is left out of account.
    """
    n = len(targets)
    total = shares.agg(F.sum("n_tokens")).first()[0]
    rate, wanted = F.lit(1.0), np.array(targets, float)
    if not total:
        return rate, [0.0] * n
    pairs = [(i, j) for i in range(n) for j in range(n)]

    def measure(rate: Column) -> tuple[np.ndarray, np.ndarray]:
        """Means over all tokens: the domains' parts, and the products ``p_i * p_j`` where the rate is within its bounds."""
        free = F.when((F.col("rate") > 0) & (F.col("rate") < max_rate), F.col("n_tokens")).otherwise(0)
        sums = shares.withColumn("rate", rate).agg(
            *[F.sum(F.col("n_tokens") * F.col("rate") * F.col(f"p{k}")) for k in range(n)],
            *[F.sum(free * F.col(f"p{i}") * F.col(f"p{j}")) for i, j in pairs]).first()
        means = np.array(sums, float) / total
        return means[:n], means[n:].reshape(n, n)

    parts, products = measure(rate)
    held = parts > 0
    scale = np.where(wanted > 0, wanted, np.where(held, parts, 1.0))
    for _ in range(MAX_STEPS):
        misfit = np.where(held, parts - wanted, 0.0)
        if np.all(np.abs(misfit) <= TOLERANCE * scale):
            break
        weighing = np.linalg.inv(products + DAMPING * np.diag(scale ** 2))
        slope, height, length = weighing @ misfit, misfit @ weighing @ misfit, 1.0
        while length > SHORTEST:
            moved = reduce(Column.__sub__, [F.col(f"p{k}") * float(length * x) for k, x in enumerate(slope)], rate)
            moved = F.least(F.lit(float(max_rate)), F.greatest(F.lit(0.0), moved))
            now = measure(moved)
            left = np.where(held, now[0] - wanted, 0.0)
            if left @ weighing @ left < height * (1 - length / 10):
                break
            length /= 2
        else:
            break
        rate, (parts, products) = moved, now
    return rate, parts.tolist()


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id_col, n_tokens, shares, rate, copies`` for every row, rows to leave out included.

    ``labelled`` has ``id_col`` and ``domain``; ``targets`` has each domain's wanted part of the tokens (sum 1), of a
    mixture as large as the input. ``shares`` maps domains to probabilities. ``copies`` is ``rate`` rounded up or
    down by the hash of the id, so that it equals the rate on average. Without labelled documents of at least two
    domains there is nothing to tell them apart by: all rates are 1. Null and empty texts have no tokens.
    """
    domains = list(targets)
    seen = labelled.join(docs.select(id_col), id_col, "left_semi").where(F.col("domain").isin(domains))
    if seen.select("domain").distinct().count() < 2:
        return docs.select(id_col, F.size(words_of(F.col(text_col))).cast("long").alias("n_tokens"),
                           F.lit(None).cast("map<string,double>").alias("shares"), F.lit(1.0).alias("rate"),
                           F.lit(1).cast("long").alias("copies"))
    model = fit_domains(docs, labelled, domains, id_col, text_col)
    shares = stored(domain_shares(docs, model, len(domains), id_col, text_col), "domain-shares")
    rate, _ = solve_rates(shares, list(targets.values()))
    chance = F.pmod(F.xxhash64(F.lit("copies"), id_col), F.lit(1 << 30)) / float(1 << 30)
    by_name = F.create_map(*[x for k, d in enumerate(domains) for x in (F.lit(d), F.col(f"p{k}"))])
    return (shares.withColumn("rate", rate)
            .select(id_col, "n_tokens", by_name.alias("shares"), "rate",
                    F.floor(F.col("rate") + chance).cast("long").alias("copies")))


def apply_mixture(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs``, each as often as its ``copies`` say; rows with a null id are left out."""
    copies = mixed.groupBy(F.col(id_col).alias("mixed_id")).agg(F.max("copies").alias("mixed_copies"))
    return (docs.join(copies, docs[id_col] == F.col("mixed_id")).where("mixed_copies > 0")
            .withColumn("mixed_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("mixed_copies"))))
            .select(*[docs[c] for c in docs.columns]))
