from collections import Counter

import numpy as np
import pytest

from seatledger.llm.language import (
    identify_languages,
    filter_identified_languages,
    ngram_counts,
    train_language_model,
)
from seatledger.llm.softmax import FtrlConfig, SparseRows, fit_temperature, softmax
from tests.helpers import get_final_plan, collect_records
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
)

LANGUAGES = sorted(SYLLABLES)


@pytest.fixture(scope="module")
def model(spark):
    langs = ["aa"] * 500 + LANGUAGES * 60
    rows = [(n, generate_text(n, 60, lang), lang) for n, lang in enumerate(langs)]
    return train_language_model(
        documents(spark, rows + EDGE_CASE_ROWS, clashing=True), 400
    )


def test_ngrams_do_not_cross_word_or_document_boundaries():
    features = ngram_counts(["Ab, ab", "", "7", "AB"])
    assert np.diff(features.bounds).tolist() == [7, 0, 0, 7]
    assert features.values.tolist() == [2] * 7 + [1] * 7
    assert features.columns[:7].tolist() == features.columns[7:].tolist()


def test_held_out_accuracy_and_calibration(model):
    labels = np.array(LANGUAGES * 200)
    for num_words, min_accuracy in ((1, 0.85), (3, 0.97), (50, 1.0)):
        texts = [
            generate_text(9000 + n, num_words, lang) for n, lang in enumerate(labels)
        ]
        predictions, scores = model.predict(texts)
        assert (predictions == labels).mean() >= min_accuracy
        assert scores.mean() == pytest.approx((predictions == labels).mean(), abs=0.05)


def test_prediction_uses_full_text(model):
    assert model.predict(
        [generate_text(1, 2000, "aa") + " " + generate_text(2, 60_000, "dd")]
    )[0] == ["dd"]


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 2000)
    columns = np.stack([labels, rng.integers(2, 300, 2000)], axis=1).ravel()
    features = SparseRows(columns, np.ones(4000), np.arange(0, 4001, 2))
    sparse, dense = (FtrlConfig(l1=l1).fit(features, labels, (2, 300)) for l1 in (3, 0))
    assert np.flatnonzero(sparse.any(axis=0)).tolist() == [0, 1]
    assert dense.any(axis=0).mean() > 0.9


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    labels = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_every_edge_case_row_gets_a_prediction(spark, model):
    predictions = identify_languages(
        documents(spark, EDGE_CASE_ROWS, clashing=True), model
    ).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        100,
        101,
        102,
        103,
        None,
    }
    assert all(0 <= row.score <= 1 for row in predictions)
    assert all((row.score == 0) == (row.lang_pred == "und") for row in predictions)


def test_filtering_returns_rows_unchanged_and_predicts_once(spark, model):
    unknown_script = "ไม\u0e48ใช\u0e48ภาษาท\u0e35\u0e48ร\u0e39\u0e49จ\u0e31ก"
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (500, unknown_script)], clashing=True)
    filtered_df = filter_identified_languages(docs_df, model, 0.9, ["bb"])
    rows = collect_records(filtered_df)
    assert {8, 2**63 - 1, -(2**63)} <= {row["doc_id"] for row in rows}
    assert not {7, 100, 109, 500} & {row["doc_id"] for row in rows}
    assert filtered_df.columns == docs_df.columns and all(
        rows[0][name] == name for name in CONFLICTING_COLUMNS
    )
    assert get_final_plan(filtered_df).count("ArrowEvalPython") == 1


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    docs_df = documents(spark, [(1, "words"), (2, "42"), (3, None)])
    empty_model = train_language_model(docs_df)
    assert {
        row.lang_pred for row in identify_languages(docs_df, empty_model).collect()
    } == {"und"}
    assert [
        row.doc_id
        for row in filter_identified_languages(docs_df, empty_model).collect()
    ] == [1]


def test_training_succeeds_when_labeled_rows_have_no_text(spark):
    docs_df = documents(spark, [(1, None, "aa"), (2, "", "bb"), (3, "words")])
    predictions = (
        identify_languages(docs_df, train_language_model(docs_df))
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row) for row in predictions] == [
        (1, "und", 0),
        (2, "und", 0),
        (3, "aa", 0.5),
    ]
