from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from splitline.llm.documents import read_documents
from splitline.llm.jobs import document_languages
from splitline.llm.kernels import ngrams
from splitline.llm.kernels.ftrl import Ftrl, fit_temperature, softmax
from splitline.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.builders import create_dataframe
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_preserves_conflicting_columns,
    create_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_rows, get_sample_dir


@pytest.fixture(scope="module")
def docs(spark):
    return read_documents(spark, get_sample_dir("sf0.01"))


@pytest.fixture(scope="module")
def model(docs):
    return train_language_model(docs, max_examples=200)


def test_held_out_predictions_are_accurate_and_calibrated(spark, docs):
    rows = (
        document_languages(spark, get_sample_dir("sf0.01"))
        .join(docs, "doc_id")
        .collect()
    )
    assert len(rows) == docs.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    accuracy = np.mean([row.lang_pred == row.lang for row in rows if row.held_out])
    assert accuracy > 0.98
    assert np.mean([row.score for row in rows if row.held_out]) == pytest.approx(
        accuracy, abs=0.02
    )


def test_training_is_independent_of_ids_and_row_order(docs, model):
    retrained = train_language_model(
        docs.select("text", "lang").repartition(5), max_examples=200
    )
    assert (
        np.array_equal(retrained.weights, model.weights)
        and retrained.temperature == model.temperature
    )


def test_prediction_does_not_truncate_long_text(spark, docs, model):
    english, german = (
        docs.filter(f"lang = '{lang}' AND n_chars > 3000").first().text
        for lang in ("en", "de")
    )
    assert (
        identify_languages(
            create_corpus(spark, [(1, english[:300] + german * 300)]), model
        )
        .first()
        .lang_pred
        == "de"
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "12 345 ?! \u0301 ²")]
    edge_case_docs = with_conflicting_columns(create_corpus(spark, rows))
    predictions = identify_languages(
        edge_case_docs.withColumn("score", lit("old")), model
    )
    assert_preserves_conflicting_columns(predictions)
    rows_with_letters = [row for row in rows if any(map(str.isalpha, row[1] or ""))]
    for row in predictions.collect():
        if (row.doc_id, row.text) in rows_with_letters:
            assert row.lang_pred in model.languages and 0.25 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert_same_rows(
        to_sorted_rows(
            filter_by_language(edge_case_docs, model, min_score=0), "doc_id", "text"
        ),
        rows_with_letters,
    )


def test_filter_keeps_only_requested_languages(docs, model):
    lang_counts = Counter(
        row.lang for row in filter_by_language(docs, model, languages=["fr"]).collect()
    )
    assert lang_counts["fr"] >= 0.98 * max(
        lang_counts.total(), docs.filter("lang = 'fr'").count()
    )


def test_learns_single_example_language_despite_class_imbalance(spark):
    rows = [(generate_text(i, 20), "common") for i in range(500)] + [
        ("это совсем другой язык", "rare"),
        (None, "none"),
    ]
    trained_model = train_language_model(
        create_dataframe(spark, "text string, lang string", rows), max_examples=20
    )
    assert trained_model.languages == ("common", "rare")
    assert (
        identify_languages(create_corpus(spark, [(1, "совсем другой")]), trained_model)
        .first()
        .lang_pred
        == "rare"
    )


def test_model_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    unlabelled = create_corpus(spark, [(1, "words"), (2, "123")]).withColumn(
        "lang", lit(None).cast("string")
    )
    empty_model = train_language_model(unlabelled)
    assert (
        to_sorted_rows(
            identify_languages(unlabelled, empty_model), "lang_pred", "score"
        )
        == [("und", 0)] * 2
    )
    assert to_sorted_rows(filter_by_language(unlabelled, empty_model), "doc_id") == [
        (1,)
    ]
    assert identify_languages(create_corpus(spark, []), empty_model).count() == 0


def test_counts_ngrams_per_text_regardless_of_block_size(monkeypatch):
    texts = pa.array(["Ab, ab!", "", "b"])
    baseline, _ = ngrams.count_ngrams(texts, 3)
    for row, normalized in enumerate([" ab ab ", " ", " b "]):
        counts = Counter(
            normalized[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalized) - n + 1)
        )
        assert sorted(baseline.take(np.array([row])).values) == sorted(counts.values())
    monkeypatch.setattr(ngrams, "BLOCK_CHARACTERS", 2)
    assert all(map(np.array_equal, ngrams.count_ngrams(texts, 3)[0], baseline))


def test_l1_penalty_zeroes_uninformative_features():
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 3, 600)
    features = np.column_stack([labels, rng.integers(3, 203, 600)]).ravel()
    examples = ngrams.SparseRows(np.arange(0, 1201, 2), features, np.ones(1200))
    weights = Ftrl(l1=3, n_batches=50).fit(examples, labels, 3, 203)
    assert (
        not weights[:, 3:].any()
        and (examples.times(weights).argmax(axis=1) == labels).all()
    )
    assert Ftrl(l1=0, n_batches=50).fit(examples, labels, 3, 203)[:, 3:].any()


def test_fit_temperature_recovers_logit_scale():
    rng = np.random.default_rng(3)
    logits = rng.normal(0, 2, (5000, 4))
    labels = rng.multinomial(1, softmax(logits)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.08)
