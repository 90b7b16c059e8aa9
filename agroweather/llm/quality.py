"""Text quality scores by regularised quadratic discriminant analysis.

Each text is described by a few transformed statistics.  Per class the mean
and the covariance of these are summed up over all labelled rows in one
aggregate, and each covariance is shrunk towards its diagonal.  A score is
the posterior from the two log densities, whose Mahalanobis distances use the
inverse Cholesky factors computed once when fitting.  Scoring is a plain
column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agroweather.llm.columns import let, words_of
from agroweather.session import new_run_dir

ACCEPT = 0.3
STATISTICS = ("length", "word_length", "variety", "symbols", "upper_case", "stops", "separators")


def statistics(text: Column) -> Column:
    """The statistics of a whole text as a struct of ``STATISTICS``.  All are
    finite for every text; NULL counts as empty.

    Shares are drawn towards their usual value, the more so the shorter the
    text, and taken on a log-odds scale, so a short text is nearer the average
    than its few characters are."""
    text = F.coalesce(text, F.lit(""))

    def hits(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    def odds(part: Column, whole: Column, usual: float, weight: float = 20.0) -> Column:
        share = (part + usual * weight) / (whole + weight)
        return F.log(share / (1 - share))

    def described(counts: Column) -> Column:
        chars, words, different = counts["chars"], counts["words"], counts["different"]
        values = (
            F.log1p(words),
            F.log((chars + 60) / (words + 10)),
            # Distinct words against what a natural text of this length has.
            F.log((different + 5) / (F.pow(words + 1, F.lit(0.93)) + 5)),
            odds(counts["symbols"], chars, 0.01),
            odds(counts["upper"], chars, 0.03),
            odds(counts["stops"], words + counts["stops"], 0.1),
            odds(counts["separators"], words + counts["separators"], 0.02),
        )
        return F.struct(*[v.alias(n) for n, v in zip(STATISTICS, values)])

    counts = let(words_of(text), lambda words: F.struct(
        F.length(text).cast("double").alias("chars"), F.size(words).cast("double").alias("words"),
        F.size(F.array_distinct(words)).cast("double").alias("different"),
        hits(r"[^\p{L}\p{N}\s.,;:'\"()\-]").alias("symbols"), hits(r"\p{Lu}").alias("upper"),
        hits(r"[.,;:?](?=\s|$)").alias("stops"),
        hits(r"(?<=\s)[^\p{L}\p{N}\s]+(?=\s|$)").alias("separators")))
    return let(counts, described)


@dataclass(frozen=True)
class ClassDensity:
    mean: np.ndarray
    inverse_factor: np.ndarray  # of the covariance's Cholesky factor
    offset: float  # log prior minus half the log determinant

    def log_density(self, values: list[Column]) -> Column:
        centred = [v - float(m) for v, m in zip(values, self.mean)]
        distance = F.lit(0.0)
        for row_number, row in enumerate(self.inverse_factor):
            part = sum((centred[i] * float(row[i]) for i in range(1, row_number + 1)), centred[0] * float(row[0]))
            distance = distance + part * part
        return F.lit(self.offset) - distance / 2


@dataclass(frozen=True)
class QualityModel:
    """Densities of class 0 and 1; without both classes every score is the
    share of class 1 among the labels (one half without labels)."""

    classes: tuple[ClassDensity, ClassDensity] | None
    share: float

    def score(self, described: Column) -> Column:
        """Probability of class 1, from 0 to 1."""
        if self.classes is None:
            return F.lit(self.share)
        values = [described[n] for n in STATISTICS]
        low, high = (c.log_density(values) for c in self.classes)
        return 1 / (1 + F.exp(F.greatest(F.least(low - high, F.lit(700.0)), F.lit(-700.0))))


def fit(labelled: DataFrame, described: str, label: str, shrinkage: float = 0.1) -> QualityModel:
    """Learn from every labelled row; rows with a NULL label are ignored.
    Only sums per class leave the executors."""
    values = [F.col(f"{described}.{n}") for n in STATISTICS]
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    sums = labelled.filter(F.col(label).isin(0, 1)).groupBy(F.col(label).alias("label")).agg(
        F.count("*").alias("n"), F.array(*[F.avg(v) for v in values]).alias("mean"),
        F.array(*[F.covar_pop(values[i], values[j]) for i, j in pairs]).alias("covariance")).collect()
    found = {int(r["label"]): r for r in sums}
    total = sum(r["n"] for r in sums)
    share = found[1]["n"] / total if 1 in found else 0.0 if total else 0.5
    if len(found) < 2:
        return QualityModel(None, share)
    classes = []
    for k in (0, 1):
        covariance = np.zeros((len(values), len(values)))
        for (i, j), c in zip(pairs, found[k]["covariance"]):
            covariance[i, j] = covariance[j, i] = c
        spread = np.diag(np.diag(covariance) + 1e-3)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * spread + 1e-6 * np.eye(len(values)))
        classes.append(ClassDensity(np.array(found[k]["mean"]), np.linalg.inv(factor),
                                    float(np.log(found[k]["n"] / total) - np.log(np.diag(factor)).sum())))
    return QualityModel(tuple(classes), share)


def held_out(row_id: Column, folds: int = 5) -> Column:
    """True for the rows kept from training: a fixed fifth of the ids."""
    return F.coalesce(F.crc32(row_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def score_documents(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    label_column: str = "quality") -> DataFrame:
    """(id, text_hash, score) for every document, from a model fitted to the
    labelled documents outside the held-out fifth.

    The statistics are computed once and stored.  Documents without a label,
    with a NULL id or an empty text are scored like any other; labels without
    a document are ignored."""
    spark = documents.sparkSession
    path = new_run_dir(spark, "statistics")
    documents.select(F.col(id_column).alias(id_column), F.xxhash64(text_column).alias("text_hash"),
                     statistics(F.col(text_column)).alias("described")).write.parquet(path)
    described = spark.read.parquet(path)
    known = labels.select(F.col(id_column), F.col(label_column).alias("label")).filter(~held_out(F.col(id_column)))
    model = fit(described.join(known, id_column), "described", "label")
    return described.select(id_column, "text_hash", model.score(F.col("described")).alias("score"))


def keep_good(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
              label_column: str = "quality", accept: float = ACCEPT) -> DataFrame:
    """The documents that score ``accept`` or more, with all their columns."""
    known = labels.select(F.col(id_column), F.col(label_column).alias("label")).filter(~held_out(F.col(id_column)))
    labelled = documents.select(id_column, text_column).join(known, id_column).select(
        statistics(F.col(text_column)).alias("described"), "label")
    model = fit(labelled, "described", "label")
    return documents.filter(model.score(statistics(F.col(text_column))) >= accept)
