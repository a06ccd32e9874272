"""Identify the language of a text by choosing the model that compresses it best."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    map_from_arrays,
    when,
    xxhash64,
)

from starcast.llm import ppm
from starcast.llm.batches import Batches, limit_arrow_batch_size
from starcast.llm.rows import doc_text, unwrap_rows, wrap_rows
from starcast.operators.ranking import top_k
from starcast.scratch import materialize

UNDETERMINED_LANGUAGE = "und"
# Together with the per-language sample size, bounds the size of the collected and broadcast model.
MAX_LANGUAGES = 256

_PREDICTION_TYPE = "struct<lang: string, score: double, bits_per_byte: double>"


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one byte-level context tree for each of the sorted ``languages``."""

    languages: list[str]
    trees: list[ppm.ContextTree]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``bits_per_byte``, computed from each row's full text.

        The score is the posterior probability under a uniform prior; ties are broken by language
        name. If the text is null or has no letters, or the model has no languages, the result is
        ``und`` with score 0 and null ``bits_per_byte``. Rows are scored independently, so ids may
        be null or duplicated. Existing columns with the output names are overwritten.
        """
        scored = wrap_rows(
            docs, self._guess().alias("guess"), _has_letter().alias("has_letter")
        )
        prediction = when(col("has_letter"), col("guess"))
        return unwrap_rows(
            limit_arrow_batch_size(scored),
            lang_pred=coalesce(prediction["lang"], lit(UNDETERMINED_LANGUAGE)),
            score=coalesce(prediction["score"], lit(0.0)),
            bits_per_byte=prediction["bits_per_byte"],
        )

    def accepted(
        self, docs: DataFrame, min_score: float = 0.5, max_bits_per_byte: float = 8.0
    ) -> DataFrame:
        """Return the rows, unchanged, whose text is confidently classified as a known language.

        Drops texts that have no letters, score below ``min_score``, or exceed ``max_bits_per_byte``
        (for example, texts in an unseen script). A model with no languages drops only the texts
        that have no letters.
        """
        prediction = self._guess()
        is_confident = (prediction["score"] >= min_score) & (
            prediction["bits_per_byte"] <= max_bits_per_byte
        )
        return limit_arrow_batch_size(docs).filter(
            _has_letter() & coalesce(is_confident, lit(True))
        )

    def _guess(self) -> Column:
        if not self.languages:
            return lit(None).cast(_PREDICTION_TYPE)
        languages, trees = self.languages, self.trees

        @arrow_udf(_PREDICTION_TYPE)
        def predict_language(texts: pa.Array) -> pa.Array:
            bits = ppm.text_code_lengths(trees, texts.to_pylist())
            min_bits = bits.min(axis=1)
            fields = [
                pa.array(languages).take(bits.argmin(axis=1)),
                1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
                min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1),
            ]
            return pa.StructArray.from_arrays(
                fields, ["lang", "score", "bits_per_byte"]
            )

        return predict_language(doc_text().cast("binary"))


def train(
    labelled: DataFrame,
    order: int = 4,
    texts_per_language: int = 1000,
    bytes_per_language: int = 2**22,
) -> LanguageModel:
    """Train on a bounded sample of ``text`` and ``lang``, with contexts of up to ``order`` bytes.

    For each language, distinct texts are sampled in hash order, without truncation, until
    ``texts_per_language`` or ``bytes_per_language`` is reached. Rows with a null label or no
    letters are ignored; if no rows remain, the model has no languages.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {ppm.MAX_ORDER}")
    valid_docs = labelled.filter(col("lang").isNotNull() & _has_letter()).select(
        col("lang").cast("string"), xxhash64("text").alias("draw"), doc_text()
    )
    sizes = materialize(
        valid_docs.selectExpr("lang", "draw", "octet_length(text) AS size").distinct()
    )
    text_counts = dict(
        sizes.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    if not (languages := sorted(text_counts)):
        return LanguageModel([], [])

    sample_keys = _sample_training_texts(
        sizes, text_counts, texts_per_language, bytes_per_language
    )
    sample = valid_docs.join(
        broadcast(sample_keys), ["lang", "draw"], "semi"
    ).distinct()
    ngram_counts = (
        sample.select("lang", col("text").cast("binary"))
        .mapInArrow(
            partial(_count_ngrams, order=order), "lang string, gram bigint, n bigint"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    tables = (
        ngram_counts.filter(pc.field("lang") == language) for language in languages
    )
    trees = [
        ppm.build_context_tree(
            table["gram"].to_numpy().view(np.uint64), table["n"].to_numpy(), order
        )
        for table in tables
    ]
    return LanguageModel(languages, trees)


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _sample_training_texts(
    sizes: DataFrame, text_counts: dict[str, int], max_texts: int, max_bytes: int
) -> DataFrame:
    """Return the ``lang`` and ``draw`` keys of the sampled texts, given per-language text counts.

    The ``draw`` hash is uniform, so a threshold filter leaves only about ``2 * max_texts`` to rank.
    """
    num_texts = map_from_arrays(
        lit(list(text_counts)), lit(list(text_counts.values()))
    )[col("lang")]
    candidates = sizes.filter(
        (col("draw") / 2.0**64 + 0.5) * num_texts <= 2 * max_texts + 50
    )
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("lang").orderBy("rank")
    ) - col("size")
    ranked = top_k(candidates, "lang", ["draw"], max_texts).withColumn(
        "before", preceding_bytes
    )
    return ranked.filter(col("before") < max_bytes).select("lang", "draw")


def _count_ngrams(batches: Batches, order: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language)).to_pylist()
            for ngrams, _, _ in ppm.iter_ngrams(texts, order):
                keys, counts = np.unique(
                    ngrams[~ppm.is_padding(ngrams)], return_counts=True
                )
                columns = [pa.repeat(language, len(keys)), keys.view(np.int64), counts]
                yield pa.record_batch(columns, ["lang", "gram", "n"])
