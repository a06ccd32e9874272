import random
from itertools import combinations

import pytest

from starcast.llm import chosen_path, near_duplicates
from starcast.llm.shingles import Similarity
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents,
    replace_random_words,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows


def brute_force_clusters(rows):
    def get_shingles(text):
        tokens = text.encode().lower().split()
        return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}

    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    roots = {doc_id: doc_id for doc_id in shingles}
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        if roots[id_a] != roots[id_b] and 100 * len(a & b) >= 75 * len(a | b):
            low, high = sorted((roots[id_a], roots[id_b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], doc_id == roots[doc_id])
        for doc_id in shingles
    ]


def shuffle_and_assign_ids(rng, texts):
    return [
        (n - 5, " ".join(text)) for n, text in enumerate(rng.sample(texts, len(texts)))
    ]


def make_mixed_corpus():
    rng = random.Random(5)
    base = words(rng, 120)
    template = words(rng, 60)
    chain = [words(rng, 100)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    base_variants = [base] * 9 + [
        replace_random_words(rng, base, rng.randint(1, 6)) for _ in range(150)
    ]
    distant_pairs = [
        replace_random_words(rng, variant, 1)
        for variant in [replace_random_words(rng, base, 5) for _ in range(8)] * 2
    ]
    templated = [template + words(rng, rng.randint(0, 90)) for _ in range(90)]
    singletons = [words(rng, rng.randint(1, 80)) for _ in range(40)]
    return shuffle_and_assign_ids(
        rng,
        [
            *base_variants,
            *distant_pairs,
            *chain,
            *templated,
            *singletons,
            base[:95],
            base[:72],
        ],
    )


def test_clusters_match_brute_force(spark):
    rows = make_mixed_corpus()
    clusters = near_duplicates.find_duplicate_clusters(make_documents(spark, rows))
    assert_rows(clusters, brute_force_clusters(rows))


def test_clusters_exceeding_node_size_match_brute_force(spark, as_if_large):
    rows = make_mixed_corpus()
    clusters = near_duplicates.find_duplicate_clusters(
        make_documents(spark, rows), Similarity(node_size=12)
    )
    assert_rows(clusters, brute_force_clusters(rows))


def test_pairs_match_at_similarity_threshold_but_not_below(spark):
    rng = random.Random(1)
    rows, expected = [], []
    for pair in range(600):
        text = words(rng, 104)
        is_duplicate = pair % 2 == 0
        rows += [
            (2 * pair, " ".join(text)),
            (2 * pair + 1, " ".join(text[: 78 + is_duplicate])),
        ]
        expected += [(2 * pair, True), (2 * pair + 1, not is_duplicate)]
    clusters = near_duplicates.find_duplicate_clusters(make_documents(spark, rows))
    assert_rows(clusters.select("doc_id", "kept"), expected)


def make_edge_case_rows():
    long_text = words(random.Random(2), 300_000)
    return [
        ((1, None), (0, 1)),
        ((2, ""), (0, 2)),
        ((3, " \t\n\v"), (0, 3)),
        ((4, "Two Words"), (1, 4)),
        ((4, "Two Words"), (1, 4)),
        ((5, " two\n\fWORDS "), (1, 4)),
        ((5, "another text under the same id"), (2, 5)),
        ((None, "two words"), (1, None)),
        ((6, "two\u00a0words"), (1, 6)),
        ((7, "É"), (1, 7)),
        ((8, "é"), (1, 8)),
        ((9, "a a a a a a a a"), (1, 9)),
        ((10, "a a a a a"), (1, 9)),
        ((11, "a a a a"), (1, 11)),
        ((12, " ".join(long_text)), (299_996, 12)),
        ((13, " ".join(long_text[50_000:])), (249_996, 12)),
    ]


def test_edge_case_rows(spark):
    cases = make_edge_case_rows()
    docs = with_conflicting_columns(make_documents(spark, [row for row, _ in cases]))
    assert_rows(
        near_duplicates.find_duplicate_clusters(docs),
        [(doc_id, size, root, doc_id == root) for (doc_id, _), (size, root) in cases],
    )


def test_keeps_one_row_per_cluster(spark):
    cases = make_edge_case_rows()[:-2]
    docs = with_conflicting_columns(make_documents(spark, [row for row, _ in cases]))
    expected = {
        (*row, *["mine"] * len(CONFLICTING_COLUMNS))
        for row, (_, root) in cases
        if row[0] == root
    }
    assert_rows(near_duplicates.drop_near_duplicates(docs), expected)


def test_empty_input(spark):
    assert (
        near_duplicates.drop_near_duplicates(make_documents(spark, [])).collect() == []
    )


def test_higher_recall_requires_more_trees_and_lower_minhash_threshold():
    default = Similarity()
    high_recall = Similarity(recall=1 - 1e-7)
    assert chosen_path.required_tree_count(default) < chosen_path.required_tree_count(
        high_recall
    )
    assert chosen_path.min_matching_minhashes(
        default
    ) > chosen_path.min_matching_minhashes(high_recall)
    with pytest.raises(ValueError, match="cannot reach"):
        chosen_path.required_tree_count(Similarity(percent=60))
