"""Language identification using sparse logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are trained on a bounded
sample, a fifth of which is held out to calibrate the scores. Texts are never truncated, and prediction
needs no shuffle: the model size depends only on the number of hashed features and languages.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from splitline.llm.documents import text_or_empty, unwrap_rows, wrap_rows
from splitline.llm.kernels.ftrl import Ftrl, fit_temperature, softmax
from splitline.llm.kernels.ngrams import N_FEATURES, SparseRows, count_ngrams, tf_idf
from splitline.llm.kernels.texts import as_lists, chunks, lengths_to_offsets
from splitline.llm.tasks import Shared, map_texts, configure_arrow_batch_size

UNDETERMINED = "und"
MAX_LANGUAGES = 256
CALIBRATION_STRIDE = 5
NGRAM_CHUNK_BYTES = 128 << 10


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one row of `weights` per entry in `languages`. Both are empty without training data."""

    languages: tuple[str, ...]
    longest_ngram: int
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, texts: pa.Array) -> pa.StructArray:
        counts, has_letter = count_ngrams(texts, self.longest_ngram)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            probabilities = softmax(
                tf_idf(counts, self.idf).times(self.weights) / self.temperature
            )[has_letter]
            labels[has_letter] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letter] = probabilities.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_model(
    docs: DataFrame,
    label: str = "lang",
    max_examples: int = 4000,
    longest_ngram: int = 3,
    trainer: Ftrl | None = None,
) -> LanguageModel:
    """Train a language classifier on rows with a non-null `label` and at least one letter in their text.

    The weights are trained on at most `max_examples` distinct texts, roughly balanced across languages.
    """
    labelled = (
        docs.select(col(label).alias("label"), "text")
        .dropna()
        .filter(col("text").rlike(r"\p{L}"))
    )
    label_counts = dict(labelled.groupBy("label").count().take(MAX_LANGUAGES + 1))
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column {label} has more than {MAX_LANGUAGES} languages")
    frequencies = _document_frequencies(labelled, longest_ngram)
    idf = (1 + np.log((1 + sum(label_counts.values())) / (1 + frequencies))).astype(
        np.float32
    )
    if not label_counts:
        return LanguageModel(
            (), longest_ngram, idf, np.zeros((0, N_FEATURES), np.float32)
        )

    def fit(sample: pa.Table) -> pa.Table:
        return pa.table(
            {
                "model": [
                    cloudpickle.dumps(
                        _fit_model(sample, longest_ngram, idf, trainer or Ftrl())
                    )
                ]
            }
        )

    fitted = (
        _sample_training_examples(labelled, label_counts, max_examples, longest_ngram)
        .groupBy()
        .applyInArrow(fit, "model binary")
    )
    return pickle.loads(fitted.first().model)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language as `lang_pred` and its calibrated probability as `score`, based only on `text`.

    Texts that are null or contain no letters get `und` and 0, as do all texts if the model has no languages.
    """
    predicted = wrap_rows(docs, guess=_predict_language(docs, model))
    return unwrap_rows(
        predicted, lang_pred=col("guess.lang_pred"), score=col("guess.score")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language is in `languages` with a score of at least `min_score`.

    `languages` defaults to the model's. If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = _predict_language(docs, model)
    allowed_languages = model.languages if languages is None else languages
    return docs.filter(
        prediction["lang_pred"].isin(list(allowed_languages))
        & (prediction["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    shared_model = Shared(docs.sparkSession, model)
    return_type = "struct<lang_pred string, score double>"
    return map_texts(
        text_or_empty(),
        lambda texts: shared_model.value.predict(texts),
        return_type,
        NGRAM_CHUNK_BYTES,
    )


def _document_frequencies(labelled: DataFrame, longest_ngram: int) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(N_FEATURES, np.int64)
        for batch in batches:
            for chunk in chunks(batch["text"], NGRAM_CHUNK_BYTES):
                np.add.at(
                    totals,
                    count_ngrams(batch["text"][chunk], longest_ngram)[0].features,
                    1,
                )
        yield pa.record_batch(
            {"feature": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    configure_arrow_batch_size(labelled.sparkSession)
    partial_counts = labelled.select("text").mapInArrow(
        count_partition, "feature long, n long"
    )
    frequencies = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        frequencies["feature"].to_numpy(), frequencies["n"].to_numpy(), N_FEATURES
    )


def _sample_training_examples(
    labelled: DataFrame, label_counts: dict[str, int], n: int, longest_ngram: int
) -> DataFrame:
    """Sample up to `n` distinct texts and return their labels and n-gram counts.

    Texts are ranked by their hash multiplied by their language's row count, which downsamples common languages.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        counts, _ = count_ngrams(texts, longest_ngram)
        fields = [
            as_lists(values, counts.offsets)
            for values in (counts.features.astype(np.int32), counts.values)
        ]
        return pa.StructArray.from_arrays(fields, ["features", "counts"])

    hashed = labelled.withColumn(
        "draw", shiftrightunsigned(xxhash64("label", "text"), 1)
    )
    label_count = create_map(
        *(lit(part) for item in label_counts.items() for part in item)
    )[col("label")]
    sample_keys = (
        hashed.select("label", "draw")
        .distinct()
        .orderBy(col("draw").cast("double") * label_count, "draw")
        .limit(n)
    )
    sample = hashed.join(broadcast(sample_keys), ["draw"], "left_semi").dropDuplicates(
        ["draw"]
    )
    ngrams = map_texts(
        col("text"),
        featurize,
        "struct<features array<int>, counts array<float>>",
        NGRAM_CHUNK_BYTES,
    )
    return sample.select("draw", "label", ngrams.alias("ngrams")).select(
        "draw", "label", "ngrams.*"
    )


def _fit_model(
    sample: pa.Table, longest_ngram: int, idf: np.ndarray, trainer: Ftrl
) -> LanguageModel:
    sample = sample.sort_by("draw")
    features, counts = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("features", "counts")
    )
    offsets = lengths_to_offsets(pc.list_value_length(sample["features"]).to_numpy())
    examples = tf_idf(SparseRows(offsets, features, counts), idf)

    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    rows_by_language = (
        np.flatnonzero(labels == language) for language in range(len(languages))
    )
    holdout_idx = np.concatenate(
        [
            rows[CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE]
            for rows in rows_by_language
        ]
    )
    train_idx = np.setdiff1d(np.arange(len(labels)), holdout_idx)

    weights = trainer.fit(
        examples.take(train_idx), labels[train_idx], len(languages), N_FEATURES
    )
    temperature = (
        fit_temperature(examples.take(holdout_idx).times(weights), labels[holdout_idx])
        if len(holdout_idx)
        else 1.0
    )
    return LanguageModel(tuple(languages), longest_ngram, idf, weights, temperature)
