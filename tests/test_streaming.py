"""Tests for streaming jobs with out-of-order input across micro-batches and two injected failures."""

import random
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starcast.models.boosted_model import BoostedModel
from starcast.operators import co_ratings
from starcast.operators.item_cf import ItemCF
from starcast.plans import replays_sql
from starcast.plans.site import SiteDataset
from starcast.schemas import FEATURES, FEED, RATINGS
from starcast.sources.tables import stream_parquet
from starcast.streaming import scoring
from tests.support import (
    assert_rows,
    assert_same_table,
    run_sql,
    session_settings,
)


@pytest.fixture(scope="module")
def site(session, data_dir):
    return SiteDataset(session, str(data_dir / "sf0.001"))


@pytest.fixture(scope="module")
def predictor(site):
    return ItemCF(site.matrix)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def run_with_restarts(job, rows: pa.Table, schema: str, source_dir, monkeypatch):
    """Fail the job just before and just after its first batch commit, then run it to completion."""
    rows = rows.take(random.Random(8).sample(range(len(rows)), len(rows)))
    source_dir.mkdir()
    pq.write_table(rows[: len(rows) // 2], source_dir / "first.parquet")
    pq.write_table(rows[len(rows) // 2 :], source_dir / "second.parquet")
    stream = stream_parquet(job.spark, str(source_dir), schema, batch_bytes=1)
    original_upsert = job.table.upsert

    def fail_before_upsert(*_):
        raise InterruptedError

    def fail_after_upsert(*args):
        original_upsert(*args)
        raise InterruptedError

    for failing_upsert in (fail_before_upsert, fail_after_upsert):
        with monkeypatch.context() as patch:
            patch.setattr(job.table, "upsert", failing_upsert)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                job.catch_up(stream)
    result = job.catch_up(stream)
    assert job.table.has_applied("batch-1")
    return result


def test_requests_are_scored_exactly_once_across_restarts(
    site, predictor, tmp_path, monkeypatch
):
    job = scoring.ItemCFStreamScorer(site.spark, str(tmp_path / "store"), predictor)
    requests = pq.read_table(f"{site.folder}/validation_pairs.parquet")
    predictions = run_with_restarts(
        job, requests, RATINGS, tmp_path / "requests", monkeypatch
    )
    expected = run_sql(site.folder, replays_sql.STREAM_CF_SCORING)
    assert_same_table(predictions, expected)
    output_files = (tmp_path / "store" / "table").rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in output_files) == len(
        expected
    )


def test_each_prediction_is_written_once_across_many_batches(spark, tmp_path):
    stub_predictor = SimpleNamespace(
        predict_rows=lambda df: df.selectExpr(
            "*", "3D AS prediction", "'neutral' AS source"
        )
    )
    job = scoring.ItemCFStreamScorer(spark, str(tmp_path), stub_predictor)
    job.table.replace(job.initial_rows())
    for batch_id in range(70):
        request = spark.sql(
            f"SELECT {batch_id} AS seq, 'u' AS user_id, 'b' AS business_id"
        )
        job.apply_batch(request, f"batch-{batch_id}")
    assert_rows(job.result().select("seq"), [(batch_id,) for batch_id in range(70)])
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 70
    )


def test_hybrid_stream_resumes_with_original_model(site, predictor, tmp_path):
    spark = site.spark
    model_path = str(tmp_path / "model")
    source_dir = tmp_path / "requests"
    requests = pq.read_table(f"{site.folder}/validation_pairs.parquet")
    source_dir.mkdir()
    for base_score, batch in ((4.0, requests[:50]), (2.0, requests[50:100])):
        BoostedModel(FEATURES, base_score, ()).save(spark, model_path)
        pq.write_table(batch, source_dir / f"{base_score}.parquet")
        store_path = str(tmp_path / "store")
        job = scoring.HybridStreamScorer(
            spark, store_path, predictor.matrix, site.features, model_path
        )
        predictions = job.catch_up(stream_parquet(spark, str(source_dir), RATINGS))
    assert predictions.count() > 50
    assert_rows(predictions.select("model_score").dropna().distinct(), [(4.0,)])
