"""Language identification by logistic regression on TF-IDF weighted character n-grams.

Features are the lowercased character 1- to 3-grams of each space-padded word, hashed into a fixed
number of columns. Any character other than a Unicode letter or mark is treated as a space.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64

from seatledger.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    to_python_strings,
    to_ragged_array,
    row_sums,
    run_lengths,
    text_slices,
)
from seatledger.llm.frames import (
    Columns,
    select_id_and_text,
    map_batches,
    map_text_batches,
    split_batches,
    text_or_empty,
    row_as_struct,
)
from seatledger.llm.sampling import approx_bottom_k_per_group, hash_to_uniform
from seatledger.llm.softmax import FtrlConfig, SparseRows, fit_temperature, softmax
from seatledger.operators.frames import compute_once
from seatledger.shipping import ship_package

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_BYTES = 128 << 10
_EXCERPT_WORDS = (1, 2, 4, 12)
_CALIBRATION_STRIDE = 5


@cache
def _case_folding_table() -> np.ndarray:
    """Build a code point table mapping letters and marks to lowercase and the rest to a space."""
    table = np.full(sys.maxunicode + 1, ord(" "), np.uint32)
    for code in range(0x40000):
        if unicodedata.category(chr(code))[0] in "LM":
            table[code] = ord(chr(code).lower()[0])
    return table


def ngram_counts(texts: Sequence[str]) -> SparseRows:
    """Count the hashed n-grams in each text. Supports at most 16,383 texts per call."""
    joined = " " + " ".join(texts) + " " * _MAX_NGRAM_LENGTH
    codes = _case_folding_table().take(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    )
    in_word = codes != ord(" ")
    size = len(codes) - _MAX_NGRAM_LENGTH
    # Sort keys hold the 1-based text index in the high bits and the feature index in the low bits.
    # Key 0 means no n-gram.
    text_keys = np.arange(1, len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    key_prefixes = text_keys.repeat([len(text) + 1 for text in texts])

    keys = np.empty((_MAX_NGRAM_LENGTH, size), np.uint32)
    hashes = np.zeros(size, np.uint32)
    first = in_word[:size]
    second = in_word[1 : size + 1]
    for shift, is_ngram in enumerate((first, first | second, second)):
        hashes += codes[shift : size + shift]
        hashes *= _HASH_MULTIPLIER
        np.multiply(
            key_prefixes | hashes >> (32 - _FEATURE_BITS), is_ngram, out=keys[shift]
        )
    keys = keys.ravel()
    keys.sort()
    keys, counts = run_lengths(keys[keys.searchsorted(text_keys[0]) :])
    offsets = np.append(keys.searchsorted(text_keys), len(keys))
    return SparseRows((keys & (_NUM_FEATURES - 1)).astype(np.intp), counts, offsets)


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalised TF-IDF rows using sublinear (logarithmic) term frequency."""
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf.take(counts.columns)
    values /= np.sqrt(row_sums(values * values, counts.bounds)).repeat(
        np.diff(counts.bounds)
    )
    return counts._replace(values=values)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier, bounded in size by languages times hashed features.

    Only features with a non-zero weight are stored; ``places`` maps all others to a zero column.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        features = tf_idf(ngram_counts(texts), self.idf)
        logits = features._replace(columns=self.places.take(features.columns)).times(
            self.weights
        )
        probabilities = softmax(logits / self.temperature)
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        predicted = np.array(self.languages, object)[probabilities.argmax(axis=1)]
        return (
            np.where(has_letter, predicted, UNDETERMINED),
            probabilities.max(axis=1) * has_letter,
        )

    def column(self, text: Column) -> Column:
        """Return the prediction as a struct column of ``lang_pred`` and ``score``."""

        @arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            results = (
                self.predict(to_python_strings(texts[s]))
                for s in text_slices(texts, _BATCH_BYTES)
            )
            languages, scores = map(np.concatenate, zip(*results))
            fields = [pa.array(languages, pa.string()), scores]
            return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

        return predict(text)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    frequencies = np.zeros(_NUM_FEATURES, np.int64)
    for batch in split_batches(batches, _BATCH_BYTES):
        np.add.at(
            frequencies, ngram_counts(to_python_strings(batch["text"])).columns, 1
        )
    columns = np.flatnonzero(frequencies)
    yield {"column": columns, "texts": frequencies[columns]}


def _compute_idf(labelled: DataFrame, num_docs: int) -> np.ndarray:
    partial_counts = map_batches(
        labelled.select("text"), _document_frequencies, "column long, texts long"
    )
    totals = (
        partial_counts.groupBy("column").agg(F.sum("texts").alias("texts")).toArrow()
    )
    frequencies = np.bincount(totals["column"], totals["texts"], _NUM_FEATURES)
    return (1 + np.log((1 + num_docs) / (1 + frequencies))).astype(np.float32)


def _build_training_examples(batch: pa.RecordBatch) -> Columns:
    """Build examples from each full text, augmented with excerpts to cover short inputs."""
    texts = []
    for text, doc_hash in zip(
        to_python_strings(batch["text"]), batch["ticket"].to_pylist()
    ):
        words = text.split()
        starts = (
            doc_hash // count % max(len(words) - count + 1, 1)
            for count in _EXCERPT_WORDS
        )
        texts += [
            text,
            *(
                " ".join(words[start : start + n])
                for start, n in zip(starts, _EXCERPT_WORDS)
            ),
        ]
    doc_indices, variants = np.divmod(np.arange(len(texts)), 1 + len(_EXCERPT_WORDS))
    columns, counts, offsets = ngram_counts(texts)
    return {
        "lang": batch["lang"].take(doc_indices),
        "ticket": batch["ticket"].take(doc_indices),
        "variant": variants,
        "columns": to_list_array(columns.astype(np.int32), offsets),
        "counts": to_list_array(counts.astype(np.int32), offsets),
    }


def _sample_training_examples(labelled: DataFrame, max_per_language: int) -> pa.Table:
    """Collect examples from at most ``max_per_language`` texts per language, in text hash order."""
    sample = approx_bottom_k_per_group(
        labelled, "lang", hash_to_uniform("doc_id", "text"), max_per_language
    )
    sample = sample.withColumn("ticket", xxhash64("doc_id", "text"))
    schema = (
        "lang string, ticket long, variant int, columns array<int>, counts array<int>"
    )
    examples = map_text_batches(
        sample, _build_training_examples, schema, _BATCH_BYTES
    ).filter("size(columns) > 0")
    return examples.toArrow().sort_by(
        [(key, "ascending") for key in ("lang", "ticket", "variant")]
    )


def train_language_model(
    docs: DataFrame, max_training_rows: int = 3600, optimiser: FtrlConfig = FtrlConfig()
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` of rows with a non-null ``lang``.

    Document frequencies are computed over all labelled rows. The classifier is fitted on the n-gram
    counts of at most ``max_training_rows`` rows, split evenly across languages; having more
    languages than that raises ``ValueError``. Every fifth text is held out for temperature
    calibration. Duplicate rows are counted per occurrence. With no labelled rows, the model has no
    languages.
    """
    labelled = select_id_and_text(docs, col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    counts = dict(
        labelled.groupBy("lang").count().limit(max_training_rows + 1).collect()
    )
    if len(counts) > max_training_rows:
        raise ValueError(
            f"{max_training_rows} training rows are too few for so many languages"
        )
    if not counts:
        return LanguageModel((), np.zeros(0), np.zeros(0), np.zeros(0), 1.0)
    idf = _compute_idf(labelled, sum(counts.values()))
    examples = _sample_training_examples(labelled, max_training_rows // len(counts))

    columns, offsets = to_ragged_array(examples["columns"])
    features = tf_idf(
        SparseRows(columns, to_ragged_array(examples["counts"])[0], offsets), idf
    )
    labels = np.asarray(pc.index_in(examples["lang"], pa.array(sorted(counts))))
    text_numbers = np.cumsum(np.asarray(examples["variant"]) == 0)
    rank_in_language = text_numbers - text_numbers[labels.searchsorted(labels)] + 1
    is_holdout = rank_in_language % _CALIBRATION_STRIDE == 0
    weights = optimiser.fit(
        features, np.where(is_holdout, -1, labels), (len(counts), _NUM_FEATURES)
    )
    holdout_indices = np.flatnonzero(is_holdout)
    temperature = fit_temperature(
        features.take(holdout_indices).times(weights), labels[holdout_indices]
    )

    is_used = weights.any(axis=0)
    compact_weights = np.pad(weights[:, is_used], ((0, 0), (1, 0)))
    weight_indices = lengths_to_offsets(is_used)[1:] * is_used
    return LanguageModel(
        tuple(sorted(counts)), idf, weight_indices, compact_weights, temperature
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its calibrated probability ``score`` per input row.

    Predictions depend only on the text, which is never truncated. Text that is null or has no
    letters gets ``und`` with score 0, as does all text if the model has no languages. Ties resolve
    to the language that sorts first. Every row is scored, including duplicates and rows with a null
    id. Other columns are ignored, empty input returns no rows, and no shuffle is needed.
    """
    ship_package(docs.sparkSession)
    predicted = docs.select("doc_id", model.column(text_or_empty()).alias("prediction"))
    return predicted.select("doc_id", "prediction.*")


def filter_identified_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, classified as one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Rows whose text is null or has no
    letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    ship_package(docs.sparkSession)
    allowed_languages = [
        name for name in languages or model.languages if name != UNDETERMINED
    ]
    rows = docs.select(row_as_struct(docs))
    rows = compute_once(rows, found=model.column(col("row.text").cast("string")))
    is_accepted = col("found.lang_pred").isin(allowed_languages) & (
        col("found.score") >= min_score
    )
    return rows.filter(is_accepted).select("row.*")
