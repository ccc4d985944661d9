import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from logwright.llm import gru, queries
from logwright.llm.language import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_document, documents, sort_rows

# Synthetic languages that share an alphabet and differ only in byte order.
RISING, FALLING = "abc " * 40, "cba " * 40


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        make_document(0, RISING, "up"),
        make_document(1, FALLING, "down"),
        make_document(2, "12", "digits"),
    ]
    return train_language_model(
        documents(spark, [*rows, make_document(3, RISING, None)]), steps=40
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.GRUParameters(
        *(array.astype(float) for array in gru.init_network(3, 4, rng))
    )
    segments, _ = gru.segment_texts([b"abcab" * 19, b"ccab"])
    labels = np.array([2, 0])
    _, gradients = gru.compute_loss_and_gradients(network, segments, labels)
    for name, weights in network._asdict().items():
        delta = 1e-6 * rng.normal(size=weights.shape)
        plus, minus = (
            network._replace(**{name: weights + sign * delta}) for sign in (1, -1)
        )
        losses = [
            gru.compute_loss_and_gradients(perturbed, segments, labels)[0]
            for perturbed in (plus, minus)
        ]
        directional_derivative = np.sum(getattr(gradients, name) * delta)
        assert directional_derivative == pytest.approx(
            (losses[0] - losses[1]) / 2, rel=1e-5
        )


def test_prediction_pools_over_entire_text(spark, model):
    texts = [RISING, FALLING, RISING * 100 + FALLING * 300]
    up, down, mixed = (
        identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert model.languages == ("down", "up")
    assert (up.lang_pred, down.lang_pred, mixed.lang_pred) == ("up", "down", "down")
    assert min(up.score, down.score) > 0.95
    assert mixed.score == pytest.approx(0.75, abs=0.03)


def test_filter_drops_non_alphabetic_and_low_confidence_texts(spark, model):
    docs = documents(
        spark, [RISING, "123 !?", None, RISING * 3 + FALLING * 3], clashing=True
    )
    assert (
        drop_unidentified(docs, model, min_score=0.8).collect()
        == docs.limit(1).collect()
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, model):
    rows = identify_languages(odd_docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {None, 1, 2, 3, 10}
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in rows
    )
    assert identify_languages(no_docs, model).isEmpty()


def test_model_without_labels_predicts_undetermined_and_keeps_prose(odd_docs, no_docs):
    model = train_language_model(no_docs)
    assert {row.lang_pred for row in identify_languages(odd_docs, model).collect()} == {
        "und"
    }
    assert drop_unidentified(odd_docs, model).count() == len(EDGE_CASE_ROWS) - 5


def test_held_out_accuracy_is_high_without_label_leakage(
    spark, sample_dir, sample, tmp_path
):
    held_out = {
        row.doc_id: row.lang
        for row in sample
        if zlib.crc32(b"%d" % row.doc_id) % 5 == 0
    }
    rows = queries.language_id(spark, sample_dir).collect()
    assert {row.doc_id for row in rows if row.held_out} == held_out.keys()
    assert (
        np.mean([row.lang_pred == held_out[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )

    corrupted_lang = when(col("doc_id").isin(*held_out), "zz").otherwise(col("lang"))
    docs = queries.read_documents(spark, sample_dir).withColumn("lang", corrupted_lang)
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    rerun_rows = queries.language_id(spark, str(tmp_path)).collect()
    assert sort_rows(row[:3] for row in rerun_rows) == sort_rows(
        row[:3] for row in rows
    )
