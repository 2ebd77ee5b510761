"""Classify document quality with a sparse rule ensemble over document-level text statistics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from kilowatch.llm.text_statistics import STATISTICS, text_statistics
from kilowatch.operators.joins import broadcast_if_small

SAMPLE_ROWS = 20_000
THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """Scores documents in one pass without a shuffle. Print ``rules`` to inspect the model."""

    rules: RuleEnsemble

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score`` (probability of label 1) and ``predicted`` (1 if >= threshold, else 0).

        Features come from the text only. Null and empty texts are scored as texts with no words.
        """
        return (
            docs.withColumn("score", text_statistics("text"))
            .withColumn("score", self.rules.probability(F.col("score")))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
        )

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of ``docs`` that score at least ``threshold``, unchanged."""
        scored = self.score(docs.select("text", F.struct("*").alias("row")), threshold)
        return scored.where(F.col("score") >= threshold).select("row.*")


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> QualityClassifier:
    """Train a classifier on the ``label`` column of ``labels``, joined to ``docs`` on ``doc_id``.

    At most ``sample_rows`` labelled documents are sampled by id hash, and only their statistics
    are collected to the driver. Null ids and labels other than 0 and 1 are ignored. Duplicate
    labels count once, and conflicting labels are both kept. With no labels, every text scores 0.5;
    with only one class, every text scores the smoothed positive rate.
    """
    sample_key = F.xxhash64("doc_id")
    sampled_labels = (
        labels.select("doc_id", F.col(label).cast("double").alias("label"))
        .where(F.col("label").isin(0, 1))
        .distinct()
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(sample_key, "label")
        .limit(sample_rows)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(sampled_labels, sample_rows), "doc_id")
        .select(
            sample_key.alias("draw"),
            "label",
            text_statistics("text").alias("statistics"),
        )
        .orderBy("draw", "label", "statistics")
        .limit(sample_rows)
        .select("label", "statistics.*")
        .toArrow()
    )
    features = {name: examples[name].to_numpy() for name in STATISTICS}
    return QualityClassifier(fit_rule_ensemble(features, examples["label"].to_numpy()))
