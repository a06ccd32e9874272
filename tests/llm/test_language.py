import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import language, ppm, queries
from tests.llm.corpus import make_documents, with_conflicting_columns
from tests.support import assert_rows, make_df

LABELLED_SCHEMA = "text string, lang string"
TRAINING_SAMPLES = [
    ("the cat sat on the mat and then the dog came with the other one", "en"),
    ("die katze saß auf der matte und dann kam der hund mit dem anderen", "de"),
    ("unlabelled", None),
    (None, "fr"),
    ("123", "es"),
]
TEXTS = st.lists(
    st.text("abé \x00", max_size=25).map(str.encode), min_size=1, max_size=4
)


def tree_of(texts, order):
    ngrams = np.concatenate([ngrams for ngrams, *_ in ppm.iter_ngrams(texts, order)])
    return ppm.build_context_tree(
        *np.unique(ngrams[~ppm.is_padding(ngrams)], return_counts=True), order
    )


def reference_code_length(train_texts, text, order):
    def context_byte_pairs(data):
        padded = b"\xff" * order + data
        return [(padded[i : i + order], byte) for i, byte in enumerate(data)]

    context_counts = defaultdict(Counter)
    for context, byte in (
        pair for sample in train_texts for pair in context_byte_pairs(sample)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in context_byte_pairs(text):
        excluded = set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            bits += math.log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@settings(deadline=None)
@given(TEXTS.filter(any), TEXTS, st.sampled_from([0, 1, 3, 7]))
def test_code_lengths_match_bytewise_reference(train_texts, texts, order):
    bits = ppm.text_code_lengths([tree_of(train_texts, order)], texts)[:, 0]
    assert bits == pytest.approx(
        [reference_code_length(train_texts, text, order) for text in texts]
    )


def test_next_byte_probabilities_sum_to_one():
    tree = tree_of([b"abracadabra", b"banana"], 2)
    for context in (b"ab", b"za", b"zz"):
        ngrams = np.arange(255, dtype=np.uint64) + np.uint64(
            int.from_bytes(context + b"\0", "big")
        )
        probabilities = np.exp2(-ppm.ngram_code_lengths(tree, ngrams))
        assert probabilities.sum() + probabilities[-1] == pytest.approx(1)


def test_code_length_covers_text_spanning_multiple_chunks():
    train_texts = [b"abcabd"]
    long_text = b"abc" * 1_500_000
    bits = ppm.text_code_lengths(
        [tree_of(train_texts, 2)], [b"ab", long_text + b"z", b"d"]
    )[:, 0]
    bits_per_repeat = reference_code_length(
        train_texts, b"abcabc", 2
    ) - reference_code_length(train_texts, b"abc", 2)
    expected = [
        reference_code_length(train_texts, text, 2) for text in (b"ab", b"abcz", b"d")
    ]
    assert bits == pytest.approx(
        np.add(expected, [0, 1_499_999 * bits_per_repeat, 0]), rel=1e-9
    )


def test_accuracy_on_held_out_documents(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    labels = dict(
        queries.table(spark, dataset_dir, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    rows = queries.document_languages(spark, dataset_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_edge_case_rows_and_conflicting_columns(spark):
    model = language.train(
        with_conflicting_columns(make_df(spark, TRAINING_SAMPLES * 2, LABELLED_SCHEMA))
    )
    assert model.languages == ["de", "en"]
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (None, "the other cat"),
        (4, "der hund"),
    ] * 2
    rows += [(5, "the dog " + "und dann der hund " * 9), (6, "совсем другой язык")]
    docs = with_conflicting_columns(make_documents(spark, rows))
    expected = [(1, "und"), (2, "und"), (3, "und"), (None, "en"), (4, "de")] * 2 + [
        (5, "de")
    ]
    predicted = model.predict(docs).filter("NOT doc_id <=> 6")
    assert_rows(
        predicted.selectExpr("doc_id", "lang_pred", "round(score)"),
        [(*row, float(row[1] != "und")) for row in expected],
    )
    accepted = model.accepted(docs)
    assert accepted.columns == docs.columns
    assert_rows(accepted.select("doc_id"), [(None,), (4,)] * 2 + [(5,)])


def test_language_ties_are_broken_alphabetically(spark):
    model = language.train(
        make_df(spark, [("same text", "b"), ("same text", "a")], LABELLED_SCHEMA)
    )
    prediction = model.predict(make_documents(spark, [(1, "some text")])).first()
    assert (prediction.lang_pred, prediction.score) == ("a", 0.5)


@pytest.mark.parametrize(
    "bound", [{"texts_per_language": 3}, {"bytes_per_language": 21}]
)
def test_training_sample_respects_size_limits(spark, bound):
    labelled = make_df(
        spark, [(f"text {n:05}", "en") for n in range(50)], LABELLED_SCHEMA
    )
    [tree] = language.train(labelled, **bound).trees
    assert tree[0][0]["count"].sum() == 30


def test_empty_training_or_prediction_input(spark):
    model = language.train(make_df(spark, [], LABELLED_SCHEMA))
    docs = make_documents(spark, [(1, "words"), (2, "42")])
    assert_rows(model.predict(docs).select("lang_pred", "score"), [("und", 0.0)] * 2)
    assert_rows(model.accepted(docs), [(1, "words")])
    assert (
        language.train(make_df(spark, TRAINING_SAMPLES, LABELLED_SCHEMA))
        .predict(docs.limit(0))
        .collect()
        == []
    )
