"""Tests for the quality, toxicity and language classifiers: held-out accuracy and data leakage."""

import random
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, inline

from panelcast.functions.literals import create_local_df
from panelcast.llm import jobs, quality
from panelcast.llm.convnet import ConvNet, split_into_windows, softmax
from panelcast.llm.language import LanguageModel
from panelcast.llm.quality import FourierFeatures, QualityModel
from panelcast.llm.sampling import SampleBound
from panelcast.llm.toxicity import ToxicityModel, ToxicityNetwork, calibrate
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import append_parquet_file, rows_of, to_pandas

EDGE_CASE_LABELS = [
    (1, 0),
    (4, 0),
    (5, 1),
    (5, 1),
    (6, None),
    (7, 0),
    (7, 1),
    (None, 1),
    (-8, 1),
]


def _load_labelled_docs(data_dir):
    docs, labels = (
        pd.read_parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels")
    )
    return docs.merge(labels, "left")


def _labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, label int")


def _make_small_network():
    rng = np.random.default_rng(0)
    return ConvNet.start(rng.standard_normal((30, 3)), (1, 2, 3), 2, 3, rng)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ConvNet(
        *(weights.astype(float) for weights in vars(_make_small_network()).values())
    )
    examples = [
        split_into_windows(rng.integers(1, 30, (size, 2)), 4, 2) for size in (3, 9, 14)
    ]
    classes = np.array([0, 2, 1])

    def compute_loss():
        pooled = np.array([network.peaks(windows).max(axis=0) for windows in examples])
        return -np.log(softmax(network.logits(pooled))[range(3), classes]).mean()

    network.filter_bias += 0.1
    dense_grads, row_indices, row_grads = network.gradients(examples, classes)
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)
    param_names = ["kernel", "filter_bias", "output", "output_bias", "embeddings"]
    trainable_masks = {
        "kernel": network.reach,
        "embeddings": np.arange(30)[:, None] > 0,
    }
    for name, gradient in zip(param_names, [*dense_grads, embedding_grads]):
        delta = (
            1e-7 * rng.standard_normal(gradient.shape) * trainable_masks.get(name, 1)
        )
        loss_before = compute_loss()
        getattr(network, name)[:] += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_windowed_max_pooling_matches_full_sequence():
    network = _make_small_network()
    symbols = np.random.default_rng(2).integers(1, 30, (9_001, 1))
    windowed, full = (
        network.peaks(split_into_windows(symbols, size, 2)).max(axis=0)
        for size in (5, 9_005)
    )
    np.testing.assert_allclose(windowed, full, rtol=1e-5)


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = documents(
        spark, [(n, "x" * 1_024) for n in range(1_000)] + [(0, "y" * 2**21)]
    )
    labels = _labels(spark, [(n, int(n % 10 == 0)) for n in range(5_000)])
    sample = SampleBound(rows=100, megabytes=1).draw(docs, labels)
    assert len(sample) == 100 and 35 < sum(sample["label"].to_pylist()) < 65
    assert sample == SampleBound(rows=100, megabytes=1).draw(
        docs.repartition(7), labels
    )
    assert len(SampleBound(rows=100, megabytes=1 / 32).draw(docs, labels)) == 32


@pytest.mark.parametrize(
    ("job", "label", "fold", "folds"),
    [(jobs.quality_scores, "quality", 1, 3), (jobs.toxicity_scores, "toxic", 0, 5)],
)
def test_scores_are_accurate_and_ignore_metadata_and_held_out_labels(
    spark, small_dir, tmp_path, job, label, fold, folds
):
    scored = to_pandas(job(spark, small_dir), ["doc_id"])
    rows = scored.merge(_load_labelled_docs(small_dir))
    assert list(rows.held_out) == [
        zlib.crc32(b"%d" % n) % folds == fold for n in rows.doc_id
    ]
    assert (
        rows.score.between(0, 1).all() and (rows.predicted == (rows.score >= 0.5)).all()
    )
    assert (rows.groupby("text").score.nunique() == 1).all()
    test_rows = rows[rows.held_out].dropna(subset=label)
    is_correct = test_rows.predicted == test_rows[label]
    assert (
        is_correct.mean() > 0.95
        and is_correct.groupby(test_rows[label]).mean().min() > 0.8
    )

    rows.loc[rows.held_out, label] = 1 - rows[label]
    append_parquet_file(
        tmp_path, jobs.DOCUMENTS, rows.assign(lang="xx", source=None)[::-1]
    )
    append_parquet_file(
        tmp_path,
        jobs.LABELS,
        rows.dropna(subset=label).astype({"quality": int, "toxic": int}),
    )
    rescored = to_pandas(job(spark, str(tmp_path)), ["doc_id"])
    np.testing.assert_allclose(rescored.score, scored.score, atol=1e-5)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(3).normal(size=(20, 2))
    bandwidths = np.array([1.0, 3.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=0)(points)
    squared_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        features @ features.T, np.exp(-squared_distances / 2), atol=0.03
    )


def test_isotonic_regression_pools_adjacent_violators_by_weight():
    fitted = quality.fit_isotonic(
        np.array([0, 1, 0, 1, 1, 2]), np.array([1, 1, 3, 1, 2, 2])
    )
    np.testing.assert_allclose(fitted, [0, 1 / 4, 1 / 4, 2 / 3, 2 / 3, 1])


def test_quality_model_is_calibrated_on_nonlinear_boundary(spark):
    rng = np.random.default_rng(4)
    points = np.zeros((6_000, len(quality.STATISTICS)))
    points[:, :2] = rng.normal(size=(6_000, 2))
    probs = np.exp(-(points**2).sum(axis=1) / 2)
    schema = "doc_id long, statistics array<double>"
    stats_df = create_local_df(spark, enumerate(points.tolist()), schema)
    labels = _labels(
        spark, enumerate((rng.random(4_000) < probs[:4_000]).astype(int).tolist())
    )

    model = QualityModel.fit(stats_df.repartition(5), labels)
    scores = to_pandas(
        stats_df.withColumn("score", model.score("statistics")), ["doc_id"]
    ).score
    assert np.abs(scores - probs)[4_000:].mean() < 0.04


def test_quality_model_handles_edge_case_rows_and_missing_labels(
    spark, odd_docs, no_docs
):
    def fit(docs, labels):
        stats_df = docs.withColumn("statistics", quality.statistics())
        return QualityModel.fit(stats_df, _labels(spark, labels))

    def get_scores(model):
        return [
            row[0]
            for row in odd_docs.select(model.score(quality.statistics())).collect()
        ]

    model = fit(odd_docs, EDGE_CASE_LABELS)
    assert len(get_scores(model)) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in get_scores(model)
    )
    assert model.keep_good(odd_docs).columns == odd_docs.columns
    assert set(get_scores(fit(no_docs, []))) == {0.5}
    assert set(get_scores(fit(odd_docs, [(4, 0)]))) == {0.0}


def test_detects_toxic_word_at_end_of_long_text():
    # "blorg" and "snarf" are placeholders for insults.
    rng = random.Random(5)
    words = generate_text(0, 400).split()
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(240)]
    texts[::6] = [
        f"{text} {rng.choice(['blorg', 'Snarf!'])} {text[:30]}" for text in texts[::6]
    ]
    network = ToxicityNetwork.train(texts, [n % 6 == 0 for n in range(240)])

    long_text = " ".join(rng.choices(words, k=100_000))
    assert network.judge(long_text)[0] < 0 < network.judge(f"{long_text} “BLORG”")[0]
    assert network.judge("")[0] < 0


def test_inferred_language_clusters_have_high_purity(small_dir):
    rows = _load_labelled_docs(small_dir).dropna()
    network = ToxicityNetwork.train(list(rows.text), list(rows.toxic), steps=1)
    contingency_table = pd.crosstab(
        rows.text.map(lambda text: network.judge(text)[1]), rows.lang
    )
    assert contingency_table.max(axis=1).sum() > 0.98 * len(rows)


def test_calibrates_threshold_per_language(spark):
    rows = [
        (threshold + (2.0 if label else -2.0), language, label)
        for language, threshold in enumerate([-3.0, 4.0])
        for label in [0, 1] * 400
    ]
    margins_df = create_local_df(spark, rows, "margin double, language int, label int")
    assert calibrate(margins_df, 3, toxic_share=0.5) == pytest.approx(
        [-3, 4, 0], abs=0.15
    )
    assert calibrate(margins_df, 3, toxic_share=0.1)[2] == pytest.approx(
        np.log(9), abs=0.05
    )


def test_toxicity_model_handles_edge_case_rows_and_missing_labels(
    spark, odd_docs, no_docs
):
    def fit(docs, labels):
        return ToxicityModel.fit_and_score(docs, _labels(spark, labels), steps=2)

    model, scored_df = fit(odd_docs, EDGE_CASE_LABELS)
    assert scored_df.where("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS)
    assert rows_of(model.score(odd_docs)) == rows_of(scored_df)

    untrained, empty_df = fit(no_docs, [])
    assert (
        empty_df.isEmpty() and untrained.score(odd_docs).where("score >= 0.5").isEmpty()
    )


def test_language_predictions_are_accurate_and_ignore_held_out_labels(
    spark, small_dir, tmp_path
):
    predictions = to_pandas(jobs.document_languages(spark, small_dir), ["doc_id"])
    rows = predictions.merge(_load_labelled_docs(small_dir))
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() > 0.98
    assert rows.score.between(0, 1).all()

    mislabelled = rows.assign(lang=rows.lang.mask(rows.held_out, "xx"), source=None)[
        ::-1
    ]
    rerun_df = jobs.document_languages(
        spark, append_parquet_file(tmp_path, jobs.DOCUMENTS, mislabelled)
    )
    pd.testing.assert_frame_equal(
        to_pandas(rerun_df, ["doc_id"]), predictions, atol=1e-3
    )


def test_language_identification_uses_full_text():
    alphabets = {"latin": "abcdefgh", "greek": "αβγδεζηθ"}
    texts = {
        name: generate_text(0, 300, letters) for name, letters in alphabets.items()
    }
    model = LanguageModel.train(list(texts.values()), list(texts), steps=40)
    [(language, score)] = model.identify([texts["latin"] * 20 + texts["greek"] * 40])
    assert language == "greek" and 0.6 < score < 0.9


def test_language_is_undetermined_without_letters_or_training_data(odd_docs, no_docs):
    def predict(model, docs):
        return docs.select("doc_id", inline(array(model.predict())))

    predictions_df = predict(LanguageModel.fit(odd_docs, steps=5), odd_docs)
    undetermined = rows_of(predictions_df.where("language NOT IN ('en', 'fr')"))
    assert undetermined == [(doc_id, "und", 0) for doc_id in (1, 2, 3, 4, None)]

    untrained = LanguageModel.fit(no_docs)
    assert set(rows_of(predict(untrained, odd_docs), "language", "score")) == {
        ("und", 0)
    }
    assert not predict(untrained, no_docs).collect()
