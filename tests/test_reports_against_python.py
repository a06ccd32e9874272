"""Check reports with ties, cutoffs and thresholds against pure-Python reference implementations."""

import pytest

from starcast.plans.catalog import REPORTS
from tests.plain_reports import EXPECTED, DATASETS
from tests.support import assert_rows, run_reports_concurrently, write_dataset


@pytest.fixture(scope="module")
def results(session, tmp_path_factory):
    paths = {
        dataset: write_dataset(tmp_path_factory.mktemp(dataset), **DATASETS[dataset])
        for dataset in DATASETS
    }
    reports = {
        name: (REPORTS[name], paths[dataset])
        for name, (dataset, *_) in EXPECTED.items()
    }
    return run_reports_concurrently(session, reports)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_python_reference(results, name):
    _, columns, compute_expected = EXPECTED[name]
    assert compute_expected()
    assert_rows(
        zip(*results[name].result().select(columns).to_pydict().values()),
        compute_expected(),
    )
