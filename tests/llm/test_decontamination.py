import random
from itertools import combinations

from starcast.llm import decontamination, seed_filter
from starcast.llm.decontamination import OverlapRule
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents,
    replace_random_words,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, make_df

QUESTION = "Which planet of the solar system has the largest number of known moons, and why is it?"


def make_benchmark(spark, items):
    return make_df(spark, items, "item_id bigint, text string")


def overlaps_at_any_offset(text, item):
    for offset in range(-len(item), len(text)):
        matches = [
            0 <= offset + i < len(text) and text[offset + i] == w
            for i, w in enumerate(item)
        ]
        if any(
            sum(matches[i : i + 16]) >= min(12, len(item)) for i in range(len(item))
        ):
            return len(item) >= 8
    return False


def test_seed_masks_have_no_false_negatives():
    rule = OverlapRule()
    placements = [
        {offset + i for i, bit in enumerate(mask) if bit == "1"}
        for mask in rule.masks
        for offset in range(rule.window - len(mask) + 1)
    ]
    for mismatches in combinations(range(rule.window), rule.window - rule.matches):
        assert any(placement.isdisjoint(mismatches) for placement in placements)


def test_overlaps_match_brute_force(spark, any_size, monkeypatch):
    monkeypatch.setattr(seed_filter, "MAX_BITS", 2**13)
    rng = random.Random(4)
    items = [words(rng, size) for size in (5, 8, 11, 12, 14, 16, 25, 40)]
    texts = []
    for item in items * 12:
        passage = replace_random_words(rng, item, rng.randint(0, len(item) // 2))[
            rng.randint(0, 2) :
        ]
        texts.append(
            words(rng, rng.randint(0, 20)) + passage + words(rng, rng.randint(0, 3))
        )
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if set(text) & set(item) and overlaps_at_any_offset(text, item)
    ]
    assert 20 < len(expected) < 70
    overlaps = decontamination.find_overlaps(
        make_documents(spark, list(enumerate(map(" ".join, texts)))),
        make_benchmark(spark, list(enumerate(map(" ".join, items)))),
    )
    assert_rows(overlaps.select("doc_key.doc_id", "item_id").distinct(), expected)


def test_overlap_span_ignores_case_and_punctuation(spark):
    perturbed = (
        QUESTION.upper().replace("SOLAR", "lunar").replace(" OF ", " -- ＯＦ!!\u00a0")
    )
    docs = make_documents(spark, [(1, "filler " * 400_000 + perturbed + " the end")])
    overlaps = decontamination.find_overlaps(
        docs, make_benchmark(spark, [(9, QUESTION)] * 2)
    )
    assert_rows(overlaps.drop("doc_key"), [(9, 400_000, 400_017, 16)])


def test_duplicate_passage_is_processed_once_and_reported_per_document(
    spark, as_if_large, monkeypatch
):
    input_counts = []
    original_seeds = decontamination._seeds

    def seeds_spy(texts, rule):
        input_counts.append(texts.count())
        return original_seeds(texts, rule)

    monkeypatch.setattr(decontamination, "_seeds", seeds_spy)
    starts = range(20, 80)
    docs = make_documents(
        spark, [(start, "filler " * start + QUESTION) for start in starts]
    )
    overlaps = decontamination.find_overlaps(
        docs, make_benchmark(spark, [(8, QUESTION), (9, QUESTION)])
    )
    assert_rows(
        overlaps.select("doc_key.doc_id", "item_id", "start", "stop"),
        [(start, item_id, start, start + 17) for start in starts for item_id in (8, 9)],
    )
    assert input_counts == [2, 1]


def test_edge_case_rows_and_conflicting_columns(spark):
    prefix, suffix = QUESTION.split(" number ")
    contaminated = [(None, QUESTION), (1, QUESTION), (1, QUESTION)]
    clean = [
        (None, "clean"),
        (1, "clean"),
        (2, None),
        (3, ""),
        (4, f"{prefix} number"),
        (5, suffix),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, contaminated + clean, partitions=1)
    )
    items = make_benchmark(
        spark, [(None, QUESTION), (1, QUESTION), (2, None), (3, ""), (4, "clean")]
    )
    assert_rows(
        decontamination.flag_contamination(docs, with_conflicting_columns(items)),
        [(row[0], True, 2, 17) for row in contaminated]
        + [(row[0], False, 0, 0) for row in clean],
    )
    assert_rows(
        decontamination.drop_contaminated(docs, items),
        [(*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in clean],
    )


def test_empty_inputs(spark):
    rows = [(1, QUESTION)]
    docs = make_documents(spark, rows)
    items = make_benchmark(spark, rows)
    assert_rows(decontamination.drop_contaminated(docs, items.limit(0)), rows)
    assert decontamination.flag_contamination(docs.limit(0), items).collect() == []
