import random
from collections import defaultdict

import pytest

from starcast.llm import lines
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows, session_settings

DUPLICATE_LINE = "a line of twenty 123"


def reference_line_dedup(rows, min_docs=3):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in text.split("\n") if None not in (doc_id, text) else []:
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            doc_id is None
            or len(normalize(line)) < 20
            or len(doc_ids) < min_docs
            or doc_id == max(doc_ids)
        )

    return [
        (
            doc_id,
            text
            and "\n".join(
                line for line in text.split("\n") if should_keep(doc_id, line)
            ),
        )
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("batch_rows", [2, 7, 10_000])
def test_dedup_across_batches_and_partitions_matches_brute_force(
    spark, as_if_large, batch_rows
):
    rng = random.Random(batch_rows)
    pool = [f"line number {n} of the shared pool" for n in range(150)]
    pool += [
        DUPLICATE_LINE,
        DUPLICATE_LINE.upper(),
        f"\t{DUPLICATE_LINE} \r",
        DUPLICATE_LINE[1:],
        "",
        "É" * 20,
        "é" * 20,
    ] * 12
    rows = [
        (n - 9, "\n".join(rng.choices(pool, k=rng.randint(0, 12)))) for n in range(80)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        assert_rows(
            lines.drop_duplicate_lines(make_documents(spark, rows)),
            reference_line_dedup(rows),
        )


def test_keep_bitmaps_store_run_boundaries(spark):
    texts = [
        f"{DUPLICATE_LINE}\n{DUPLICATE_LINE}\nx\n{DUPLICATE_LINE}",
        DUPLICATE_LINE,
        f"{DUPLICATE_LINE}\n{DUPLICATE_LINE}",
        "x",
    ]
    docs = make_documents(spark, list(enumerate(texts)))
    bitmaps = lines.build_keep_bitmaps(docs)
    assert_rows(
        bitmaps.select("doc_key.doc_id", "keep"), [(0, [0, 2, 3, 4]), (1, [0, 1])]
    )
    assert_rows(
        lines.apply_bitmaps(docs, bitmaps, count_as="lost"),
        [(0, "x", 3), (1, "", 1), (2, texts[2], 0), (3, "x", 0)],
    )


def test_edge_case_rows_and_conflicting_columns(spark, any_size):
    rare_line = "held by only two documents"
    rows = [
        (1, rare_line),
        (1, rare_line),
        (1, f"{rare_line}\n{DUPLICATE_LINE}"),
        (2, rare_line),
        (None, rare_line),
    ]
    rows += [
        (None, DUPLICATE_LINE),
        (3, None),
        (4, ""),
        (5, f"{DUPLICATE_LINE}\nown\n" * 20_000),
        (6, DUPLICATE_LINE),
    ]
    rows += [(0, f"\u00a0{DUPLICATE_LINE}"), (0, f"\v{DUPLICATE_LINE}\f")]
    result = lines.drop_duplicate_lines(
        with_conflicting_columns(make_documents(spark, rows))
    )
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_rows(
        result,
        [
            (*row, *["mine"] * len(CONFLICTING_COLUMNS))
            for row in reference_line_dedup(rows)
        ],
    )


def test_empty_input(spark):
    assert lines.drop_duplicate_lines(make_documents(spark, [])).collect() == []
