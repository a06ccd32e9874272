"""End-to-end tests that run the jobs through the CLI. All data is synthetic."""

import csv
import json
from pathlib import Path

import pytest

from starcast.cli import main
from starcast.operators.item_cf import BLENDING_SETTINGS, FilteringSettings
from starcast.plans import ratings_sql
from starcast.schemas import BUSINESS
from starcast.sources.outputs import read_table
from tests.brute_force import Ratings
from tests.support import assert_rows, assert_same_table, run_sql

HEADER = "user_id,business_id,stars"
STARS_BY_BUSINESS = {"good": 5.0, "fair": 3.0, "poor": 1.0}
RATINGS = [
    (f"u{n}", name, stars)
    for n in range(12)
    for name, stars in STARS_BY_BUSINESS.items()
]
RATINGS += [("u0", "unlisted", 2.0), ("u0", "unlisted", 4.0)]
PAIRS = [
    ("u1", "good", 4.0),
    ("u1", "good", 5.0),
    ("u12", "poor", 2.0),
    ("u1", "unlisted", 3.0),
]
# A single tree with a learning rate of 1 fits each business's stars exactly.
SINGLE_TREE_ARGS = ["--trees", "1", "--learning-rate", "1"]


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> dict:
        main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_command


def write_lines(path: Path, lines) -> Path:
    path.write_text("".join(f"{line}\n" for line in lines))
    return path


def csv_lines(rows) -> list[str]:
    return [",".join(map(str, row)) for row in rows]


def read_published_rows(report: dict) -> list[tuple]:
    rows = []
    for part_file in Path(report["output"]).glob("*.csv"):
        header, *lines = part_file.read_text().splitlines()
        assert header == "user_id, business_id, prediction"
        rows += [
            (u, b, float(score) if score else None) for u, b, score in csv.reader(lines)
        ]
    return rows


@pytest.fixture
def inputs(tmp_path):
    input_dir = tmp_path / "inputs"
    input_dir.mkdir()
    write_lines(
        input_dir / "site_train.csv",
        [HEADER, *csv_lines(RATINGS), HEADER, "u1,good,?", "u2"],
    )
    write_lines(input_dir / "pairs.csv", [HEADER, *csv_lines(PAIRS), HEADER, ",good,1"])
    user_features = {"review_count": 3, "average_stars": 3.0, "useful": 0, "fans": 0}
    users = [{"user_id": f"u{n}", **user_features} for n in range(13)]
    write_lines(input_dir / "user.json", map(json.dumps, users))
    businesses = [{"business_id": "good", "stars": 1.0, "review_count": 12}] + [
        {"business_id": name, "stars": stars, "review_count": 12}
        for name, stars in STARS_BY_BUSINESS.items()
    ]
    write_lines(input_dir / "business.json", map(json.dumps, businesses))
    return input_dir


def test_item_cf_reports_skipped_row_counts(run, inputs, tmp_path):
    paths = inputs / "site_train.csv", inputs / "pairs.csv", tmp_path / "out"
    report = run("item-cf", *paths, "--neighbors", 2)
    labels = {row[:2]: row[2] for row in PAIRS}
    settings = FilteringSettings(neighbors=2)
    expected = {pair: Ratings(RATINGS).predict(*pair, settings)[0] for pair in labels}
    assert_rows(
        read_published_rows(report),
        [(*pair, score) for pair, score in expected.items()],
    )
    squared_errors = [(expected[pair] - stars) ** 2 for pair, stars in labels.items()]
    assert report == {
        "rating_rows": len(RATINGS),
        "rating_headers": 2,
        "unusable_rating_rows": 2,
        "pair_rows": 4,
        "pair_headers": 2,
        "unusable_pair_rows": 1,
        "labelled_pairs": 3,
        "rmse": pytest.approx((sum(squared_errors) / 3) ** 0.5),
        "output": str(tmp_path / "out" / "v000001"),
    }
    assert (
        run("evaluate", tmp_path / "out", inputs / "pairs.csv")["rmse"]
        == report["rmse"]
    )


def test_boosted_reports_rows_with_missing_features(spark, run, inputs, tmp_path):
    report = run(
        "boosted", inputs, inputs / "pairs.csv", tmp_path / "out", *SINGLE_TREE_ARGS
    )
    assert_rows(
        read_published_rows(report),
        [
            ("u1", "good", 5.0),
            ("u1", "good", 5.0),
            ("u12", "poor", 1.0),
            ("u1", "unlisted", None),
        ],
    )
    assert (report["ratings_without_features"], report["pairs_without_features"]) == (
        2,
        1,
    )
    assert (report["labelled_pairs"], report["rmse"]) == (2, pytest.approx(0.5**0.5))
    rejected_df = read_table(
        spark, str(tmp_path / "out" / "set_aside" / "pairs_without_features")
    )
    missing_features = ["business_stars", "business_review_count"]
    assert_rows(rejected_df.drop("seq"), [("u1", "unlisted", missing_features)])


def test_invalid_profile_lines_are_counted(run, inputs, tmp_path):
    with open(inputs / "user.json", "a") as user_file:
        user_file.write('{"fans": 3}\nnot json\n{"user_id": "u0", "review_cou\n')
    report = run("train", inputs, tmp_path / "model", *SINGLE_TREE_ARGS)
    assert (report["user_profile_rows"], report["unusable_user_profile_rows"]) == (
        13,
        3,
    )
    assert (
        report["business_profile_rows"],
        report["unusable_business_profile_rows"],
    ) == (4, 0)


@pytest.mark.parametrize("name", ["_b.csv", ".b.csv", "late/_b.csv", "_late/b.csv"])
def test_ingest_rejects_files_hidden_from_spark(run, tmp_path, name):
    batch_dir = tmp_path / "delivery"
    (batch_dir / name).parent.mkdir(parents=True)
    for file_name in ("a.csv", "_SUCCESS", name):
        write_lines(batch_dir / file_name, [HEADER, "u,b,1"])
    with pytest.raises(ValueError, match=name.removesuffix("/b.csv")) as exc_info:
        run("ingest", "ratings", batch_dir, tmp_path / "table", tmp_path / "quarantine")
    assert "_SUCCESS" not in str(exc_info.value)


def test_train_requires_exactly_one_ratings_file(run, inputs, tmp_path):
    write_lines(inputs / "old_train.csv", [HEADER])
    with pytest.raises(ValueError, match="old_train.csv"):
        run("train", inputs, tmp_path / "model")


def test_hybrid_accepts_pairs_without_labels(run, inputs, tmp_path):
    pairs = [row[:2] for row in PAIRS]
    unlabelled_path = write_lines(
        tmp_path / "unlabelled.csv", ["user,business", *csv_lines(pairs)]
    )
    report = run("hybrid", inputs, unlabelled_path, tmp_path / "out", *SINGLE_TREE_ARGS)
    cf_predictions = [
        (*pair, Ratings(RATINGS).predict(*pair, BLENDING_SETTINGS)[0]) for pair in pairs
    ]
    assert_rows(
        read_published_rows(report),
        [
            (u, b, 0.99 * STARS_BY_BUSINESS.get(b, score) + 0.01 * score)
            for u, b, score in cf_predictions
        ],
    )
    assert (report["labelled_pairs"], report["rmse"]) == (0, None)


def test_saved_model_scores_new_batch(spark, run, inputs, tmp_path):
    assert run("train", inputs, tmp_path / "model", *SINGLE_TREE_ARGS)["trees"] == 1
    batch_path = write_lines(tmp_path / "later.csv", ["user,business", "u3,fair", "u4"])
    report = run("score", tmp_path / "model", inputs, batch_path, tmp_path / "out")
    assert_rows(read_published_rows(report), [("u3", "fair", 3.0)])
    rejected_df = read_table(spark, str(tmp_path / "out" / "set_aside" / "pair_lines"))
    assert_rows(
        rejected_df.select("line_number", "line", "reason"), [(3, "u4", "short")]
    )


def test_ingest_quarantines_with_file_line_and_reason(spark, run, tmp_path):
    batch_dir = tmp_path / "delivery"
    batch_dir.mkdir()
    write_lines(
        batch_dir / "1.csv",
        [HEADER, '"u",b ,+4,note', "", HEADER, ",b,1", HEADER.upper()],
    )
    write_lines(batch_dir / "2.csv", ["u,headless,1", "u,b,9", "u,headless,1"])
    report = run(
        "ingest", "ratings", batch_dir, tmp_path / "table", tmp_path / "quarantine"
    )
    ingested_df = (
        read_table(spark, str(tmp_path / "table"))
        .orderBy("seq")
        .drop("seq", "file_name")
    )
    assert list(map(tuple, ingested_df.collect())) == [
        ('"u"', "b ", 4.0),
        ("u", "b", 9.0),
    ]
    assert report["rows"] == 2
    rejected_rows = read_table(spark, str(tmp_path / "quarantine")).collect()
    assert_rows(
        [
            (Path(row.file_name).name, row.line_number, row.reason)
            for row in rejected_rows
        ],
        [("1.csv", 3, "short"), ("1.csv", 5, "missing_id"), ("1.csv", 6, "bad_stars")],
    )


def test_report_publishes_parquet(spark, run, data_dir, tmp_path):
    tables_dir = data_dir / "sf0.001"
    report = run("report", "rating_data_summary", tables_dir, tmp_path / "summary")
    assert_same_table(
        spark.read.parquet(report["output"]),
        run_sql(tables_dir, ratings_sql.RATING_DATA_SUMMARY),
    )
    assert run("superseded", tmp_path / "summary") == {"superseded": []}
    run("report", "rating_data_summary", tables_dir, tmp_path / "summary")
    assert run("superseded", tmp_path / "summary") == {"superseded": [report["output"]]}
