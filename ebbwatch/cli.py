"""Command-line interface. Run with `python -m ebbwatch <command>` or through spark-submit."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.models.scorer import ChurnScorer
from ebbwatch.plans import merging, retraining, serving, tuning
from ebbwatch.plans.baselines import compare_baselines
from ebbwatch.plans.ensembles import experiment_with_ensembles
from ebbwatch.plans.error_analysis import train_and_analyse_errors
from ebbwatch.plans.exploration import explore
from ebbwatch.plans.feature_engineering import engineer_features
from ebbwatch.plans.final_model import build_final_model, rehearse_deployment
from ebbwatch.plans.ingestion import ingest_extracts
from ebbwatch.plans.preparation import prepare_tables
from ebbwatch.plans.promotion import ModelVersions, retrain_and_promote
from ebbwatch.plans.reporting import report_likely_churners
from ebbwatch.plans.spot_check import spot_check
from ebbwatch.plans.training_run import run_training
from ebbwatch.queries import (
    encoding,
    evaluation,
    explanation,
    jobs,
    modelling,
    preparation,
    profiling,
)
from ebbwatch.schema import REPORT_THRESHOLD
from ebbwatch.session import build_session
from ebbwatch.sources.store import ResultStore
from ebbwatch.sources.tables import read_with_schema
from ebbwatch.streaming import monitoring, scoring
from ebbwatch.streaming.encoding import count_surnames
from ebbwatch.streaming.running import await_all, read_stream

STAGES: dict[str, Callable[[DataFrame, ResultStore], DataFrame]] = {
    "exploration": explore,
    "tables": prepare_tables,
    "features": engineer_features,
    "baselines": compare_baselines,
    "spot-check": spot_check,
    "random-search": tuning.search_at_random,
    "grid-search": tuning.search_grid,
    "ensembles": experiment_with_ensembles,
    "final-model": build_final_model,
    "errors": train_and_analyse_errors,
    "rehearsal": rehearse_deployment,
}

STREAMS = {
    "scores": scoring.score_feed,
    "list": scoring.keep_list_current,
    "drift": monitoring.track_weekly_drift,
    "metrics": monitoring.track_daily_metrics,
    "surnames": count_surnames,
}

ANALYSES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        profiling,
        preparation,
        encoding,
        modelling,
        explanation,
        evaluation,
        jobs,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ebbwatch").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    result = args.run(args, ResultStore(spark, args.output))
    if result is not None:
        result.show()


def _train(args: argparse.Namespace, store: ResultStore) -> DataFrame:
    return run_training(store.spark, args.input, store.root)


def _ingest(args: argparse.Namespace, store: ResultStore) -> DataFrame:
    ingest_extracts(args.input, store)
    return store.read("files")


def _stage(args: argparse.Namespace, store: ResultStore) -> DataFrame:
    return STAGES[args.name](
        read_with_schema(store.spark, args.input, "bank_customers"), store
    )


def _report(args: argparse.Namespace, store: ResultStore) -> DataFrame:
    customers = read_with_schema(store.spark, args.input, "bank_customers")
    ranked = report_likely_churners(
        _load_scorer(args, store.spark), customers, store, args.threshold
    )
    return ranked.orderBy("list_rank")


def _score(args: argparse.Namespace, store: ResultStore) -> DataFrame:
    return serving.score_customers(
        _load_scorer(args, store.spark), store.spark.read.parquet(args.input), store
    )


def _explain(args: argparse.Namespace, store: ResultStore) -> DataFrame:
    return serving.explain_customers(
        _load_scorer(args, store.spark), store.spark.read.parquet(args.input), store
    )


def _tune(args: argparse.Namespace, store: ResultStore) -> DataFrame:
    customers = read_with_schema(store.spark, args.input, "bank_customers")
    return tuning.tune_for_metrics(customers, store, args.metrics, args.space).filter(
        "chosen"
    )


def _promote(args: argparse.Namespace, store: ResultStore) -> DataFrame:
    spark = store.spark
    registry = ModelVersions(store)
    if not registry.has_one_in_use():
        registry.put_into_use(registry.add(_load_scorer(args, spark)))
    comparison = retrain_and_promote(
        _read_snapshot(args, spark),
        read_with_schema(spark, args.input, "holdout_customers"),
        registry,
    )
    return comparison.select("deployed_f1", "retrained_f1", "promoted").limit(1)


def _merge(args: argparse.Namespace, store: ResultStore) -> DataFrame:
    if not store.has(merging.TARGET_TABLE):
        merging.store_snapshot(_read_snapshot(args, store.spark), store)
    merged = merging.merge_feed(
        read_with_schema(store.spark, args.input, "customer_feed"), store
    )
    return merged.groupBy("action").count()


def _retrain(args: argparse.Namespace, store: ResultStore) -> DataFrame:
    snapshot = _read_snapshot(args, store.spark)
    new_customers = read_with_schema(store.spark, args.input, "holdout_customers")
    if not retraining.has_model(store):
        retraining.train_first_version(snapshot, store)
    return retraining.train_next_version(snapshot, new_customers, store)


def _stream(args: argparse.Namespace, store: ResultStore) -> None:
    spark = store.spark
    match args.name:
        case "scores" | "list":
            table = "customer_feed"
            job_args = [_load_scorer(args, spark)]
        case "drift":
            table = "customer_feed"
            job_args = [_read_snapshot(args, spark)]
        case "metrics":
            table = "past_scores"
            job_args = [_read_snapshot(args, spark)]
        case _:
            table, job_args = "bank_customers", []
    await_all(
        STREAMS[args.name](
            read_stream(spark, args.input, table), *job_args, store, args.every
        )
    )


def _analyse(args: argparse.Namespace, store: ResultStore) -> DataFrame:
    return store.write(args.name, ANALYSES[args.name](store.spark, args.input))


def _read_snapshot(args: argparse.Namespace, spark: SparkSession) -> DataFrame:
    if args.snapshot is None:
        raise SystemExit("this needs --snapshot, the labelled customer table")
    return read_with_schema(spark, args.snapshot, "bank_customers")


def _load_scorer(args: argparse.Namespace, spark: SparkSession) -> ChurnScorer:
    if args.model is None:
        raise SystemExit("this needs --model")
    model_store = ResultStore(spark, args.model)
    if ModelVersions(model_store).has_one_in_use():
        return ModelVersions(model_store).in_use()
    if ChurnScorer.is_saved_in(model_store):
        return ChurnScorer.load(model_store)
    return ChurnScorer.from_nodes(
        read_with_schema(spark, args.model, "saved_trees"), _read_snapshot(args, spark)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ebbwatch", description="Customer-attrition analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        summary: str,
        input_help: str,
        choices: Mapping[str, Callable] | None = None,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="name", help="one of the names below"
            )
            descriptions = [
                f"{choice}\n    {job.__doc__.splitlines()[0]}"
                for choice, job in choices.items()
            ]
            subparser.epilog = "\n".join(descriptions)
        subparser.add_argument("--input", required=True, help=input_help)
        subparser.add_argument("--output", required=True, help="folder for the results")
        return subparser

    add_command(
        "train",
        _train,
        "run the whole workflow, resuming if it was stopped",
        "folder of CSV files",
    )
    add_command(
        "ingest",
        _ingest,
        "load CSV files and set bad lines aside",
        "folder of CSV files",
    )
    add_command(
        "stage",
        _stage,
        "run one stage of the workflow",
        "labelled customer table",
        STAGES,
    )
    add_command(
        "analyse",
        _analyse,
        "run one ready-made analysis",
        "folder of the tables",
        ANALYSES,
    )
    report = add_command(
        "report", _report, "write the ranked list of likely leavers", "customer table"
    )
    score = add_command(
        "score",
        _score,
        "attach a probability and a prediction to every row",
        "customer table",
    )
    explain = add_command(
        "explain", _explain, "break every score down by feature", "customer table"
    )
    tune = add_command(
        "tune",
        _tune,
        "choose and save the best model for each metric",
        "labelled customer table",
    )
    promote = add_command(
        "promote",
        _promote,
        "retrain, and use the new model if better",
        "customers labelled since",
    )
    merge = add_command(
        "merge", _merge, "merge a feed into the stored customer table", "customer feed"
    )
    retrain = add_command(
        "retrain",
        _retrain,
        "add a version of the logistic model",
        "customers labelled since",
    )
    stream = add_command(
        "stream", _stream, "run a streaming job", "folder where files arrive", STREAMS
    )

    report.add_argument(
        "--threshold",
        type=float,
        default=REPORT_THRESHOLD,
        help="probability to exceed",
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    tune.add_argument(
        "--metrics",
        nargs="+",
        choices=tuning.TUNING_METRICS,
        default=tuning.DEFAULT_METRICS,
    )
    tune.add_argument(
        "--space",
        type=json.loads,
        default=tuning.METRIC_SPACE,
        help="values to try, as JSON",
    )
    for model_parser in (report, score, explain, promote, stream):
        model_parser.add_argument(
            "--model", help="saved model folder, or a node table with --snapshot"
        )
    for snapshot_parser in (report, score, explain, promote, merge, retrain, stream):
        snapshot_parser.add_argument("--snapshot", help="labelled customer table")
    return parser
