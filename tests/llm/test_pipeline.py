import random

import corpus_pipeline
from starcast.scratch import materialize
from starcast.sources.outputs import read_table
from tests.llm.corpus import replace_random_words, with_conflicting_columns, words
from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"
FOOTER = "all rights are reserved by nobody"


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(0)
    item = " ".join(words(rng, 20))
    original = words(rng, 200)
    texts = {n: " ".join(words(rng, 50)) + f"\n{FOOTER}" for n in (1, 2, 3)}
    texts |= {
        4: " ".join(original),
        5: " ".join(replace_random_words(rng, original, 2)),
        6: f"so {item}",
    }
    texts |= {7: None, 8: "", 9: "12345", None: " ".join(words(rng, 3000))}
    rows = [
        (n, text, "en" if n != 2 else None, None, None) for n, text in texts.items()
    ]
    make_df(spark, [(1, item)], BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    input_df = docs = with_conflicting_columns(
        make_df(spark, [*rows, rows[0]], DOCUMENT_SCHEMA)
    )

    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results.append(sorted(docs.collect(), key=lambda row: row.doc_id or 0))
    *filtered, chunks = results
    assert [[row.doc_id for row in stage_rows] for stage_rows in filtered] == [
        [None, 1, 1, 2, 3, 4, 5, 6],
        [None, 1, 1, 2, 3, 4, 5, 6],
        [None, 1, 2, 3, 4, 6],
        [None, 1, 2, 3, 4],
    ]
    assert [row.doc_id for row in filtered[-1] if FOOTER in row.text] == [3]
    assert all(row.n_chars == len(row.text) for row in filtered[-1])
    assert [row.doc_id for row in chunks if row.piece == 0] == [None, 1, 2, 3, 4]


def test_empty_inputs(spark, tmp_path):
    make_df(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], BENCHMARK_SCHEMA).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_main_writes_packed_sequences(spark, tmp_path):
    rows = [
        (n, text, "en", "web", len(text))
        for n, text in enumerate(["a cat", "A CAT", "dog"])
    ]
    make_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], BENCHMARK_SCHEMA).write.parquet(f"{tmp_path}/benchmark.parquet")
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/out"])
    [sequence] = read_table(spark, f"{tmp_path}/out").collect()
    assert (sequence.doc_ids, sequence.offsets, len(sequence.ids)) == (
        [0, 2],
        [0, 3],
        4 * 5,
    )
