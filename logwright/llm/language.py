"""Identify each document's language with a recurrent network trained on the corpus's labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    greatest,
    length,
    lit,
    pmod,
    substring,
    when,
)

from logwright.llm import gru
from logwright.llm.corpus import (
    with_optimizer_barrier,
    doc_id,
    pack_row,
    hash_to_uniform,
    text_or_empty,
)
from logwright.llm.skew import join_lookup
from logwright.llm.tasks import rebatch_by_size, ship_package

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their GRU classifier. ``network`` is None if the model is untrained."""

    languages: tuple[str, ...]
    network: gru.GRUParameters | None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language and its pooled probability for each UTF-8 text.

        Null texts are labelled ``und``.
        """
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        valid_texts = texts.drop_null()
        if self.network is not None and len(valid_texts):
            batches = rebatch_by_size(
                [pa.record_batch({"text": valid_texts})], "text", _BATCH_BYTES
            )
            probs = [
                gru.predict_pooled_probabilities(self.network, b["text"].to_pylist())
                for b in batches
            ]
            probs = np.concatenate(probs)
            valid_indices = np.flatnonzero(texts.is_valid())
            labels[valid_indices], scores[valid_indices] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        predicted_langs = pa.array([*self.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays(
            [predicted_langs, scores], ["lang_pred", "score"]
        )


def train_language_model(
    labelled_docs: DataFrame,
    max_examples: int = 4000,
    excerpt_chars: int = 1000,
    hidden_size: int = 16,
    steps: int = 200,
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` columns.

    Samples at most ``max_examples`` excerpts of up to ``excerpt_chars`` characters, stratified
    equally by language. Documents are sampled map-side, and both documents and excerpts are chosen
    by hash, so reruns are deterministic. Rows with a null language or no letters are ignored.
    Increase ``hidden_size`` and ``steps`` for more than a handful of languages.
    """
    language = col("lang").cast("string").alias("lang")
    sample_hash = hash_to_uniform(doc_id(), text_or_empty()).alias("lot")
    examples = labelled_docs.select(language, text_or_empty(), sample_hash).filter(
        "lang IS NOT NULL"
    )
    lang_counts = examples.groupBy("lang").count()
    approx_rank = col("lot") * col("count")
    sampled = join_lookup(examples, lang_counts, "lang", ["lot"]).filter(
        approx_rank * lang_counts.count() < max_examples
    )
    start = pmod(F.hash("text"), greatest(length("text") - excerpt_chars, lit(0)) + 1)
    excerpt = (
        substring("text", start + 1, excerpt_chars).cast("binary").alias("excerpt")
    )
    excerpts = sampled.filter(col("text").rlike(_LETTER)).select(
        approx_rank.alias("turn"), "lang", excerpt
    )
    train_rows = (
        excerpts.distinct().orderBy(*excerpts.columns).limit(max_examples).collect()
    )
    if not train_rows:
        return LanguageModel((), None)
    languages = sorted({row.lang for row in train_rows})
    segments, offsets = gru.segment_texts([bytes(row.excerpt) for row in train_rows])
    labels = np.repeat(
        [languages.index(row.lang) for row in train_rows], np.diff(offsets)
    )
    return LanguageModel(
        tuple(languages), gru.train(segments, labels, hidden_size, steps)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1, predicted from the full text.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model is
    untrained. Ties go to the language that sorts first. Predictions depend only on the text, so
    null and duplicate ids have no effect.
    """
    return _predict_languages(docs, model).select("doc_id", "prediction.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows for which ``identify_languages`` finds a language scoring at least ``min_score``.

    An untrained model cannot score texts, so in that case only texts without letters are dropped.
    """
    if model.network is None:
        return docs.filter(text_or_empty().rlike(_LETTER))
    is_identified = col("prediction.lang_pred") != UNDETERMINED
    is_confident = col("prediction.score") >= min_score
    return (
        _predict_languages(docs, model)
        .filter(is_identified & is_confident)
        .select("row.*")
    )


def is_held_out(num_folds: int = 5) -> Column:
    """Return whether the CRC32 of the document id, as a string, is divisible by ``num_folds``.

    Documents with a null id are never held out.
    """
    return (crc32(doc_id().cast("string").cast("binary")) % num_folds).eqNullSafe(0)


def _predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    @arrow_udf("lang_pred STRING, score DOUBLE")
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    ship_package(docs.sparkSession)
    text = col("row.text").cast("string")
    valid_text = when(text.rlike(_LETTER), text.cast("binary"))
    return with_optimizer_barrier(
        docs.select(pack_row(), doc_id()), prediction=predict(valid_text)
    )
