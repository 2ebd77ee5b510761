"""Test text statistics, lasso optimality conditions and held-out classifier accuracy."""

from __future__ import annotations

from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kilowatch.llm import quality
from kilowatch.llm.queries import quality_scores
from kilowatch.llm.rule_ensemble import fit_rule_ensemble, lasso_logistic
from kilowatch.llm.tables import DOCUMENTS, LABELS
from kilowatch.llm.text_statistics import STATISTICS, measure_texts
from tests.llm.corpus import make_documents, prose
from tests.rows import make_df, collect_sorted

LABEL_SCHEMA = "doc_id BIGINT, quality BIGINT"


def test_statistics_for_short_and_empty_texts():
    stats, empty_stats = measure_texts(
        pa.array(["Go on.\nGo on.\n\n#1 winner", ""])
    ).to_pylist()
    assert empty_stats == dict.fromkeys(STATISTICS, 0)
    assert stats == pytest.approx(
        {
            "words": 6,
            "mean_word_bytes": 3,
            "short_word_share": 5 / 6,
            "long_word_share": 0,
            "lettered_word_share": 5 / 6,
            "letter_share": 14 / 18,
            "capital_share": 2 / 18,
            "digit_share": 1 / 18,
            "punctuation_share": 2 / 18,
            "symbol_share": 1 / 18,
            "words_per_line": 2,
            "closed_line_share": 2 / 3,
            "repeated_line_share": 1 / 3,
            "top_word_share": 2 / 6,
            "repeated_word_share": 2 / 6,
            "repeated_pair_share": 1 / 5,
            "repeated_phrase_share": 0,
        }
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(3)
    design = np.vstack([np.ones(2000, bool), rng.random((30, 2000)) < 0.4])
    labels = (
        rng.random(2000) < 1 / (1 + np.exp(1 - 2.0 * design[1] + 1.5 * design[2]))
    ) * 1.0
    weights = lasso_logistic(design, labels, price=25)
    gradient = design @ (1 / (1 + np.exp(-weights @ design)) - labels)
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert gradient[:3] == pytest.approx([0, -25, 25], abs=0.2)
    assert np.abs(gradient[3:]).max() <= 25


def test_learns_known_conjunction_and_compiles_it_to_spark(spark):
    rng = np.random.default_rng(4)
    features = {name: rng.random(3000) for name in ("a", "b", "noise", "more_noise")}
    labels = ((features["a"] > 0.6) & (features["b"] <= 0.5)) * 1.0
    ensemble = fit_rule_ensemble(features, labels)
    top_rule = max(ensemble.weights, key=lambda rule: abs(ensemble.weights[rule]))
    assert {(cond.feature, cond.above) for cond in top_rule} == {
        ("a", True),
        ("b", False),
    }
    assert len(ensemble.weights) < 25 and "a > 0." in str(ensemble)

    df = spark.createDataFrame(pa.table({"n": np.arange(3000), **features}))
    spark_probs = [
        p
        for _, p in collect_sorted(
            df.select("n", ensemble.probability(F.struct(*features)))
        )
    ]
    rule_masks = [
        np.all([cond.holds(features) for cond in rule], axis=0)
        for rule in ensemble.weights
    ]
    log_odds = ensemble.intercept + np.dot(list(ensemble.weights.values()), rule_masks)
    assert spark_probs == pytest.approx(1 / (1 + np.exp(-log_odds)))
    assert np.mean((np.array(spark_probs) > 0.5) == labels) > 0.99


def test_held_out_accuracy_is_high_without_label_leakage(spark, sample_dir, tmp_path):
    scores = quality_scores(spark, sample_dir)
    labels = LABELS.read(spark, sample_dir)
    labeled_scores = scores.join(labels, "doc_id")
    held_out = labeled_scores.where("held_out").toArrow().to_pandas()
    assert (held_out.quality == 0).sum() >= 5
    assert (held_out.predicted == held_out.quality).mean() >= 0.97

    flipped_label = F.when(F.col("held_out"), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labeled_scores.withColumn("quality", flipped_label).write.parquet(
        LABELS.path(str(tmp_path))
    )
    docs_without_metadata = DOCUMENTS.read(spark, sample_dir).drop(
        "lang", "source", "n_chars"
    )
    docs_without_metadata.repartition(3).write.parquet(DOCUMENTS.path(str(tmp_path)))
    assert collect_sorted(quality_scores(spark, str(tmp_path))) == collect_sorted(
        scores
    )


def test_drops_low_quality_documents_and_limits_training_sample(spark):
    rng = Random(5)
    texts = [
        prose(rng, 50) + "." if n % 2 else "$$$ buy " * (9 + n) for n in range(200)
    ]
    docs = make_documents(spark, texts)
    labels = make_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(5000)])
    with mock.patch.object(
        quality, "fit_rule_ensemble", wraps=fit_rule_ensemble
    ) as fit_spy:
        classifier = quality.fit_quality_classifier(docs, labels, sample_rows=60)
    assert len(fit_spy.call_args.args[1]) == 60
    assert collect_sorted(classifier.keep_good(docs)) == collect_sorted(
        docs.where("doc_id % 2 = 1")
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        ([(None, 0), (0, None), (1, 7), (99, 0)], 0.5),
        ([(0, 1), (0, 1), (1, 1)], 0.75),
        ([(2, 0), (2, 1)], 0.5),
    ],
)
def test_uninformative_labels_produce_constant_score(spark, labels, score):
    docs = make_documents(spark, [None, "", "Some words."])
    classifier = quality.fit_quality_classifier(
        docs, make_df(spark, LABEL_SCHEMA, labels)
    )
    assert (
        collect_sorted(classifier.score(docs), "score", "predicted")
        == [(pytest.approx(score), 1)] * 3
    )
