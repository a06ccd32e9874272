"""Predict star ratings with Spark. Each command prints a JSON report when it is done."""

import argparse
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from starcast.functions.weights import MEANS, DefaultVotes, Similarity
from starcast.jobs import ingest, merge, predict, retrain
from starcast.jobs.predict import Report
from starcast.models.boosting import BoostingSettings
from starcast.operators.blending import CF_SHARE
from starcast.operators.item_cf import (
    BLENDING_SETTINGS,
    STANDALONE_SETTINGS,
    FilteringSettings,
    ItemCF,
)
from starcast.plans.catalog import REPORTS
from starcast.plans.site import SiteDataset
from starcast.schemas import BUSINESS, FEED, RATINGS, USER
from starcast.scratch import scratch_scope
from starcast.session import build_session
from starcast.sources.files import read_lines
from starcast.sources.outputs import VersionedOutput, publish_table
from starcast.sources.tables import stream_parquet
from starcast.streaming import feed, scoring, similarities
from starcast.streaming.job import StreamingJob

PROFILE_KINDS = {"users": USER, "businesses": BUSINESS}

FEED_JOBS = {
    "matrix": feed.LiveMatrix,
    "business-means": feed.BusinessMeans,
    "cold-start-exits": feed.ColdStartExits,
    "co-raters": feed.CoRaterCounts,
    "similarities": similarities.LiveSimilarities,
}
PREDICTION_JOBS = {
    "daily-rmse": scoring.DailyAccuracy,
    "item-cf": scoring.ItemCFStreamScorer,
}

SHOW_DEFAULT = "default: %(default)s"
PATH_HELP = {
    "training_file": "headed CSV of user, business and stars",
    "training_folder": "folder with *train.csv, user.json and business.json",
    "pairs_file": "headed CSV of user, business and, optionally, the true stars",
    "rating_files": "delivered CSV files of ratings",
    "pair_files": "delivered CSV files of pairs to score",
    "user_files": "delivered JSON Lines files of user profiles",
    "business_files": "delivered JSON Lines files of business profiles",
    "delivery": "delivered text files; later file names win",
    "tables": "folder of Parquet tables",
    "source": "folder in which Parquet files of events or requests arrive",
    "model": "where the fitted model is stored",
    "predictions": "the output path of an earlier job",
    "store": "where the maintained table lives; the first run builds it from the tables",
    "output": "where the result is published",
    "quarantine": "where rejected lines are published",
}


def item_cf(spark: SparkSession, args: Namespace) -> Report:
    """Score the requested pairs with item-based collaborative filtering."""
    paths = args.training_file, args.pairs_file, args.output
    return predict.run_item_cf(
        spark, *paths, _parse_filtering_settings(args), args.multi_line
    ).report


def item_cf_delivered(spark: SparkSession, args: Namespace) -> Report:
    """Combine incoming and stored ratings, then score the incoming pairs."""
    ratings = SiteDataset(spark, args.tables)["ratings"]
    lines = read_lines(spark, args.rating_files), read_lines(spark, args.pair_files)
    return predict.run_item_cf_on_deliveries(
        ratings, *lines, args.output, _parse_filtering_settings(args)
    ).report


def boosted(spark: SparkSession, args: Namespace) -> Report:
    """Score the requested pairs with boosted trees trained on user and business profiles."""
    paths = args.training_folder, args.pairs_file, args.output
    return predict.run_boosted(
        spark, *paths, _parse_boosting_settings(args), args.multi_line
    ).report


def hybrid(spark: SparkSession, args: Namespace) -> Report:
    """Score the requested pairs with a blend of boosted trees and collaborative filtering."""
    paths = args.training_folder, args.pairs_file, args.output
    settings = (
        _parse_boosting_settings(args),
        _parse_filtering_settings(args),
        args.cf_share,
        args.multi_line,
    )
    return predict.run_hybrid(spark, *paths, *settings).report


def train(spark: SparkSession, args: Namespace) -> Report:
    """Train and save a boosted tree model."""
    paths = args.training_folder, args.model
    return predict.train_model(
        spark, *paths, _parse_boosting_settings(args), args.multi_line
    )


def retrain_model(spark: SparkSession, args: Namespace) -> Report:
    """Retrain with incoming data and promote the new model if it performs better on validation."""
    files = args.rating_files, args.user_files, args.business_files
    incoming = retrain.IncomingData(*(read_lines(spark, path) for path in files))
    site = SiteDataset(spark, args.tables)
    paths = (args.model, args.output)
    return retrain.retrain_and_promote(
        site, incoming, *paths, _parse_boosting_settings(args)
    ).report


def score(spark: SparkSession, args: Namespace) -> Report:
    """Score incoming pairs with a saved model."""
    features, counts = predict.read_features(spark, args.training_folder)
    lines = read_lines(spark, args.pair_files)
    return (
        counts
        | predict.run_saved_model(args.model, features, lines, args.output).report
    )


def evaluate(spark: SparkSession, args: Namespace) -> Report:
    """Evaluate published predictions against labelled pairs."""
    return predict.evaluate(spark, args.predictions, args.pairs_file, args.multi_line)


def ingest_delivery(spark: SparkSession, args: Namespace) -> Report:
    """Parse incoming files into a typed table."""
    lines = read_lines(spark, args.delivery)
    paths = (args.output, args.quarantine)
    if args.name in PROFILE_KINDS:
        table = ingest.ingest_profiles(lines, PROFILE_KINDS[args.name], *paths)
    elif args.name == "ratings":
        table = ingest.ingest_ratings(lines, *paths)
    else:
        table = ingest.ingest_pairs(lines, *paths)
    return {
        "rows": table.count(),
        "output": VersionedOutput(spark, args.output).current(),
    }


def merge_delivery(spark: SparkSession, args: Namespace) -> Report:
    """Merge incoming records into a stored table and publish the changed rows."""
    site = SiteDataset(spark, args.tables)
    lines = read_lines(spark, args.delivery)
    if kind := PROFILE_KINDS.get(args.name):
        store, inputs = merge.StoredProfiles(spark, args.store, kind), [
            f"{kind.entity}_profiles"
        ]
        incoming = ingest.accept_profiles(lines, kind, args.quarantine)
    else:
        store_class, inputs = {
            "matrix": (merge.StoredMatrix, ["ratings"]),
            "similarities": (merge.StoredSimilarities, ["ratings"]),
            "predictions": (merge.StoredPredictions, ["ratings", "validation_pairs"]),
        }[args.name]
        store = store_class(spark, args.store)
        incoming = ingest.accept_ratings(lines, args.quarantine)
    if not store.exists():
        store.build(*(site[name] for name in inputs))
    merge_results = store.apply(incoming)
    changes = publish_table(
        merge_results.filter(store.is_change), f"{args.store}/last_changes"
    )
    return {
        "delivered_rows": incoming.count(),
        "changed_rows": changes.count(),
        "changes": VersionedOutput(spark, f"{args.store}/last_changes").current(),
        "store": args.store,
    }


def stream(spark: SparkSession, args: Namespace) -> Report:
    """Incrementally update a stored table from the rating feed, or score a stream of requests."""
    job = _build_streaming_job(SiteDataset(spark, args.tables), args)
    schema = RATINGS if isinstance(job, scoring.StreamScorer) else FEED
    job.start(
        stream_parquet(spark, args.source, schema), args.interval
    ).awaitTermination()
    return {"store": args.store}


def report(spark: SparkSession, args: Namespace) -> Report:
    """Compute a named report over a directory of tables."""
    table = publish_table(REPORTS[args.name](spark, args.tables), args.output)
    return {
        "rows": table.count(),
        "output": VersionedOutput(spark, args.output).current(),
    }


def superseded(spark: SparkSession, args: Namespace) -> Report:
    """List the output directories that later runs have superseded and that can be deleted."""
    return {"superseded": VersionedOutput(spark, args.output).superseded()}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        path_args: str,
        *parents: ArgumentParser,
        names: Sequence[str] = (),
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=parents,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        if names:
            subparser.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for path_arg in path_args.split():
            subparser.add_argument(path_arg, help=PATH_HELP[path_arg])
        subparser.set_defaults(run=handler)
        return subparser

    csv_opts = ArgumentParser(add_help=False)
    csv_opts.add_argument(
        "--multi-line", action="store_true", help="quoted fields may span lines"
    )
    boosting_opts = _build_boosting_parser()
    cf_opts = _build_filtering_parser(STANDALONE_SETTINGS)
    blending_opts = _build_filtering_parser(BLENDING_SETTINGS)
    blending_opts.add_argument(
        "--cf-share", type=float, default=CF_SHARE, help=SHOW_DEFAULT
    )

    add_command(
        "item-cf", item_cf, "training_file pairs_file output", cf_opts, csv_opts
    )
    add_command(
        "item-cf-delivered",
        item_cf_delivered,
        "tables rating_files pair_files output",
        cf_opts,
    )
    add_command(
        "boosted", boosted, "training_folder pairs_file output", boosting_opts, csv_opts
    )
    add_command(
        "hybrid",
        hybrid,
        "training_folder pairs_file output",
        boosting_opts,
        blending_opts,
        csv_opts,
    )
    add_command("train", train, "training_folder model", boosting_opts, csv_opts)
    incoming_args = "rating_files user_files business_files"
    add_command(
        "retrain", retrain_model, f"tables {incoming_args} model output", boosting_opts
    )
    add_command("score", score, "model training_folder pair_files output")
    add_command("evaluate", evaluate, "predictions pairs_file", csv_opts)
    add_command("superseded", superseded, "output")
    record_types = ["ratings", "pairs", *PROFILE_KINDS]
    add_command(
        "ingest", ingest_delivery, "delivery output quarantine", names=record_types
    )
    stores = ["matrix", "similarities", "predictions", *PROFILE_KINDS]
    add_command(
        "merge", merge_delivery, "tables delivery store quarantine", names=stores
    )
    jobs = [*FEED_JOBS, "trending", *PREDICTION_JOBS, "hybrid"]
    stream_parser = add_command("stream", stream, "tables source store", names=jobs)
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop once caught up"
    )
    stream_parser.add_argument(
        "--model", help="the stored model that 'hybrid' answers with"
    )
    report_parser = add_command("report", report, "tables output", names=list(REPORTS))
    report_parser.epilog = "\n".join(
        f"{name}: {plan.__doc__}" for name, plan in REPORTS.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.run is stream and args.name == "hybrid" and not args.model:
        parser.error("the hybrid stream needs --model")
    spark = build_session()
    with scratch_scope(spark):
        print(json.dumps(args.run(spark, args)))


def _build_streaming_job(site: SiteDataset, args: Namespace) -> StreamingJob:
    spark, store = site.spark, args.store
    if args.name in FEED_JOBS:
        return FEED_JOBS[args.name](spark, store, site["ratings"])
    if args.name in PREDICTION_JOBS:
        return PREDICTION_JOBS[args.name](spark, store, ItemCF(site.matrix))
    if args.name == "hybrid":
        return scoring.HybridStreamScorer(
            spark, store, site.matrix, site.features, args.model
        )
    return feed.TrendingBusinesses(spark, store)


def _build_boosting_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    for field in fields(BoostingSettings):
        flag = f"--{field.name.replace('_', '-')}"
        parser.add_argument(
            flag, type=field.type, default=field.default, help=SHOW_DEFAULT
        )
    return parser


def _parse_boosting_settings(args: Namespace) -> BoostingSettings:
    return BoostingSettings(
        *(getattr(args, field.name) for field in fields(BoostingSettings))
    )


def _build_filtering_parser(defaults: FilteringSettings) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("--neighbors", type=int, help=SHOW_DEFAULT)
    parser.add_argument("--mean", choices=MEANS, help=SHOW_DEFAULT)
    parser.add_argument(
        "--default-voting", action="store_true", help="damp ill-supported weights"
    )
    parser.set_defaults(
        filtering=defaults, neighbors=defaults.neighbors, mean=defaults.similarity.mean
    )
    return parser


def _parse_filtering_settings(args: Namespace) -> FilteringSettings:
    similarity = Similarity(args.mean, DefaultVotes() if args.default_voting else None)
    return replace(args.filtering, neighbors=args.neighbors, similarity=similarity)
