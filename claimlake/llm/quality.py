"""Document quality from the text's own evidence and from the sites it comes from.

A classifier fitted on labelled documents gives each text a probability of being good. Sites
carry information too: a document from a host, or a section of it, that publishes mostly good
texts is more likely good. Small sites say little, so their rates are shrunk: a section towards
its host and a host towards all documents, as strongly as the spread between sites suggests
(empirical Bayes). A document's own evidence is left out of its sites' rates.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ensure_checkpoint_dir

#: Labelled documents that the classifier is fitted on, at most.
FIT_ROWS = 20_000
#: Everything but signs and digits.
_PLAIN = bytes(b for b in range(256) if chr(b) not in "#$%&*+/<=>@[\\]^_`{|}~!0123456789")


def text_features(text: str | None) -> list[float]:
    """Length, repetition, signs and capitals of a text; all zero for null and blank ones."""
    words = (text or "").split()
    if not words:
        return [0.0] * 6
    counts = Counter(words)
    return [
        float(np.log1p(len(words))),
        float(np.log(len(words) / len(counts))),
        max(counts.values()) / len(words),
        len(text.encode().translate(None, _PLAIN)) / len(text),
        sum(word.isupper() and len(word) > 1 for word in words) / len(words),
        len(text) / len(words) / 10,
    ]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def features(texts: pd.Series) -> pd.Series:
    return texts.map(text_features)


def fit_classifier(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """Fit on the ``text`` of at most ``FIT_ROWS`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``good`` (0 or 1; null ones are left out). Returns a function
    from a text column to the probability of being good. If no labels are known, or all are
    alike, their share is everyone's probability.
    """
    chosen = labels.where("good is not null").select("doc_id", "good").orderBy(F.xxhash64("doc_id"), "good").limit(FIT_ROWS)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.select(features("text").alias("features"), F.col("good").cast("double").alias("label")).checkpoint()
    low, high = rows.agg(F.min("label"), F.max("label")).first()
    if low == high:
        return lambda text: F.lit(0.5 if low is None else low)
    model = LogisticRegression(regParam=1e-4).fit(rows.select(array_to_vector("features").alias("features"), "label"))
    weights, start = model.coefficients.toArray(), model.intercept

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        logits = np.array([text_features(t) for t in texts]).reshape(-1, len(weights)) @ weights + start
        return pd.Series(1 / (1 + np.exp(-np.clip(logits, -30, 30))))

    return probability


def _spread(groups: DataFrame, mean: float) -> float:
    """How many documents a group's prior weighs: few if groups differ much, many if they don't.

    The variance between groups beyond what chance gives, by the method of moments.
    """
    rate = F.col("good") / F.col("n")
    n, squares, k = groups.agg(F.sum("n"), F.sum(F.col("n") * (rate - mean) ** 2), F.count(F.lit(1))).first()
    chance = mean * (1 - mean)
    if not n or not chance:
        return 1e6
    between = (squares - (k - 1) * chance) / n
    return float(np.clip(chance / between - 1, 1, 1e6)) if between > 0 else 1e6


def judge_quality(docs: DataFrame, labels: DataFrame, host: Column, section: Column, accept: float = 0.5) -> DataFrame:
    """All rows of ``docs`` as a struct ``document``, with the evidence and the verdict.

    ``labels`` has ``doc_id`` and ``good`` (0 or 1). ``host`` and ``section`` are columns of
    ``docs``; rows where they are null form a host or section of their own. Adds ``text_quality``
    (classifier), ``site_quality`` (shrunk rate of the section without this document),
    ``quality`` (both combined) and ``accepted`` (``quality >= accept``). Repeated rows are
    judged alike.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    probability = fit_classifier(docs, labels)
    judged = docs.select(F.struct("*").alias("document"), host.alias("host"), section.alias("section"), probability(F.col("text")).alias("text_quality"))
    sections = judged.groupBy("host", "section").agg(F.sum("text_quality").alias("good"), F.count(F.lit(1)).alias("n")).checkpoint()
    hosts = sections.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    good, n = sections.agg(F.sum("good"), F.sum("n")).first()
    mean = float(np.clip(good / n, 1e-6, 1 - 1e-6)) if n else 0.5
    host_weight, section_weight = _spread(hosts, mean), _spread(sections, mean)
    sites = sections.alias("s").join(hosts.alias("h"), F.expr("s.host <=> h.host")).select(
        F.col("s.host").alias("at_host"), F.col("s.section").alias("at_section"),
        F.struct("s.good", "s.n").alias("in_section"), F.struct("h.good", "h.n").alias("in_host"),
    )
    own, logit = F.col("text_quality"), lambda p: F.log(p / (1 - p))
    host_rate = (F.col("in_host.good") - own + host_weight * mean) / (F.col("in_host.n") - 1 + host_weight)
    site_rate = (F.col("in_section.good") - own + section_weight * host_rate) / (F.col("in_section.n") - 1 + section_weight)
    certain = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), own))
    return (
        judged.join(sites, F.expr("host <=> at_host and section <=> at_section"))
        .withColumn("site_quality", F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), site_rate)))
        .withColumn("quality", 1 / (1 + F.exp(-(logit(certain) + logit(F.col("site_quality")) - float(np.log(mean / (1 - mean)))))))
        .select("document", "text_quality", "site_quality", "quality", (F.col("quality") >= accept).alias("accepted"))
    )
