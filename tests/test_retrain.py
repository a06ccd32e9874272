"""Tests for retraining on incoming data, with interruptions and reruns. All data is synthetic."""

import json

import pytest

from starcast.cli import main
from starcast.jobs.retrain import IncomingData, retrain_and_promote
from starcast.models.boosted_model import BoostedModel
from starcast.sources.outputs import read_table
from tests.support import write_dataset

# There are too few rows for a tree split, so each model predicts the mean of its training rows.
EXISTING_RATINGS = [("u", "b", 1.0), ("u", "b", 3.0), ("newcomer", "b", 2.0)]
INCOMING_RATING_LINES = ["u,b,4.5", "u,b,4.5", "u,unlisted,1", "u,b,?"]
OLD_MEAN, NEW_MEAN = 2.0, 3.0


def write_site_tables(base_dir, label, ratings=EXISTING_RATINGS) -> str:
    return write_dataset(
        base_dir / "tables",
        ratings=ratings,
        validation_pairs=[
            ("u", "b", label),
            ("newcomer", "b", None),
            ("u", "unlisted", 1.0),
            (None, "b", 1.0),
        ],
        user_profiles=[("u", 3, 3.0, 0, 0)],
        business_profiles=[("b", 3.0, 9)],
    )


def write_incoming_files(incoming_dir, rating_lines=INCOMING_RATING_LINES) -> list[str]:
    user = {
        "user_id": "newcomer",
        "review_count": 1,
        "average_stars": 2.0,
        "useful": 0,
        "fans": 0,
    }
    contents = {
        "ratings.csv": ["user_id,business_id,stars", *rating_lines],
        "users.json": [json.dumps(user), "{cut"],
        "businesses.json": [
            json.dumps({"business_id": "b", "stars": 3.5, "review_count": 11})
        ],
    }
    incoming_dir.mkdir()
    for name, lines in contents.items():
        (incoming_dir / name).write_text("\n".join(lines))
    return [str(incoming_dir / name) for name in contents]


@pytest.fixture
def served(spark, tmp_path):
    return lambda: BoostedModel.load(spark, str(tmp_path / "model")).base


def test_retrain_command_keeps_old_model_on_rmse_tie(spark, tmp_path, served, capsys):
    tables_dir = write_site_tables(tmp_path, label=2.5)
    files = write_incoming_files(tmp_path / "delivery")
    main(
        ["retrain", tables_dir, *files, str(tmp_path / "model"), str(tmp_path / "runs")]
    )
    report = json.loads(capsys.readouterr().out.splitlines()[-1])
    assert (report["old_rmse"], report["new_rmse"], report["promoted"]) == (
        0.5,
        0.5,
        False,
    )
    assert served() == OLD_MEAN
