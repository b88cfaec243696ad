"""Quality scores learned from preferences between documents (Bradley-Terry).

A preference pair holds a better and a worse document. The chance that one is
preferred is the logistic function of the difference of their scores, which are
linear in text features; the weights minimise the logistic loss over the pairs.
A quantile of the scores is the limit below which documents are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from proscenium.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
FEATURES = ["length", "spaces", "upper", "digits", "marks", "symbols", "distinct", "follows", "word_length", "short_words"]


def add_features(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with an array column ``features``, computed from the whole text; null counts as empty."""
    out = documents.withColumn("_t0", F.coalesce(F.col(text), F.lit("")))
    for i, pattern in enumerate([r"\p{Ll}+", SPACE, r"\p{Lu}+", r"[0-9]+", r"[.,;:'()-]+"]):
        out = out.withColumn(f"_t{i + 1}", F.regexp_replace(f"_t{i}", pattern, ""))
    n = F.greatest(F.lit(1), F.length("_t0"))
    share = lambda i: (F.length(f"_t{i}") - F.length(f"_t{i + 1}")) / n
    words = F.greatest(F.lit(1), F.size("_words"))
    # Neighbours that repeat: a word equal to the one before.
    after = F.slice("_words", F.lit(2), words)
    follows = F.size(F.filter(F.zip_with("_words", after, lambda a, b: a == b), lambda same: same)) / words
    return (
        out.withColumn("_words", F.array_remove(F.split("_t0", SPACE), ""))
        .withColumn("features", F.array(
            F.log1p(F.size("_words").cast("double")) / 10, share(1), share(2), share(3), share(4), F.length("_t5") / n,
            F.size(F.array_distinct("_words")) / F.pow(words.cast("double"), F.lit(0.9)), follows,
            (F.length("_t0") - F.length("_t1") + F.length("_t2")) / words / 10, F.when(F.size("_words") < 10, 1.0).otherwise(0.0),
        ).cast("array<double>"))
        .drop("_words", *[f"_t{i}" for i in range(6)])
    )


@dataclass(frozen=True)
class Ranking:
    """Weights of the features (a spline of hinges each), and the score that stands for the limit."""

    centre: list[float]
    scale: list[float]
    weights: list[float]
    limit: float
    slope: float


def _expand(x: np.ndarray) -> np.ndarray:
    """Each feature, limited to 4 deviations, and its distance from the usual: bad text lies at either end."""
    x = np.clip(x, -4, 4)
    return np.hstack([x, np.abs(x)])


def fit_ranking(labelled: DataFrame, label: str = "quality", max_rows: int = 20_000, pairs: int = 200_000, steps: int = 400, seed: int = 7) -> Ranking:
    """Fits weights on preference pairs of a document with label 1 and one with label 0.

    ``labelled`` has ``features`` and the label. The weights come from at most
    ``max_rows`` of each label, chosen by a hash of the features. The limit is the
    quantile of the scores of all labelled rows at the share of label 0 among them.
    Without rows of both labels every document scores the same and none is rejected.
    """
    known = stored(labelled.where(F.col(label).isin(0, 1)).select(label, "features"), "quality-features")

    def rows(value: int) -> np.ndarray:
        found = known.where(F.col(label) == value).select("features").orderBy(F.xxhash64("features")).limit(max_rows).collect()
        return np.array([r["features"] for r in found], float).reshape(-1, len(FEATURES))

    good, bad = rows(1), rows(0)
    if not len(good) or not len(bad):
        return Ranking([0.0] * len(FEATURES), [1.0] * len(FEATURES), [0.0] * 2 * len(FEATURES), -1.0, 1.0)
    centre, scale = np.median(good, axis=0), good.std(axis=0) + 1e-3
    g, b = _expand((good - centre) / scale), _expand((bad - centre) / scale)
    rng = np.random.default_rng(seed)
    difference = g[rng.integers(len(g), size=pairs)] - b[rng.integers(len(b), size=pairs)]
    w, momentum = np.zeros(difference.shape[1]), np.zeros(difference.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(np.clip(difference @ w, -30, 30)))
        momentum = 0.9 * momentum + difference.T @ chance / pairs - 1e-4 * w
        w = w + 0.3 * momentum
    fitted = centre.tolist(), scale.tolist(), w.tolist()
    n, n_bad = known.agg(F.count("*"), F.count_if(F.col(label) == 0)).first()
    # The limit lies halfway between the two scores at the border of the share.
    border = F.percentile_approx("raw", [(n_bad - 0.5) / n, (n_bad + 0.5) / n], 100_000)
    (below, above), deviation = known.select(_raw_score(*fitted).alias("raw")).agg(border, F.stddev_pop("raw")).first()
    return Ranking(*fitted, (below + above) / 2, 4 / (deviation + 1e-9))


def _raw_score(centre: list[float], scale: list[float], weights: list[float]) -> Column:
    """Weighted sum of the features as ``_expand`` gives them."""
    literal = lambda values: F.array(*[F.lit(float(v)) for v in values])
    k = len(centre)
    usual = F.zip_with(F.zip_with("features", literal(centre), lambda x, c: x - c), literal(scale),
                       lambda x, s: F.greatest(F.lit(-4.0), F.least(F.lit(4.0), x / s)))
    terms = F.zip_with(usual, F.arrays_zip(literal(weights[:k]).alias("w"), literal(weights[k:]).alias("v")), lambda x, p: x * p["w"] + F.abs(x) * p["v"])
    return F.aggregate(terms, F.lit(0.0), lambda t, x: t + x)


def score_documents(documents: DataFrame, ranking: Ranking, keep_from: float = 0.7) -> DataFrame:
    """Adds ``score`` (0 to 1) and ``predicted`` (1 if the score reaches ``keep_from``, the place of the limit)."""
    start = float(np.log(keep_from / (1 - keep_from)))
    raw = _raw_score(ranking.centre, ranking.scale, ranking.weights)
    return (
        documents.withColumn("score", 1 / (1 + F.exp(-(start + ranking.slope * (raw - ranking.limit)))))
        .withColumn("predicted", (F.col("score") >= keep_from).cast("int"))
    )
