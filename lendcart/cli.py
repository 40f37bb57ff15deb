"""Loan-risk classification and market-basket mining on Apache Spark."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from lendcart.functions.items import RULE_FORMATS
from lendcart.jobs.loan_risk import PRESETS, run_loan_risk
from lendcart.jobs.market_basket import run_market_basket
from lendcart.jobs.releases import ModelRegistry, retrain_and_release
from lendcart.loans import ID
from lendcart.operators.mining.baskets import clean_baskets
from lendcart.operators.splits import DEFAULT_SEED, DEFAULT_WEIGHTS
from lendcart.queries import (
    baskets,
    evaluation,
    modelling,
    preparation,
    profiling,
    streams,
)
from lendcart.session import build_session
from lendcart.sources.tables import in_catalog
from lendcart.sources.text import write_lines
from lendcart.streaming.applications import ApplicationScoring, IntakeQuality
from lendcart.streaming.base import BATCH_BYTES
from lendcart.streaming.baskets import FrequentItems, PairRules, ReceiptSuggestions
from lendcart.streaming.model_refresh import ModelRefresh
from lendcart.streaming.scores import CurrentRisk, DailyAccuracy

QUERY_MODULES = (preparation, profiling, modelling, evaluation, baskets, streams)

STREAM_JOBS = {
    "intake-quality": IntakeQuality,
    "application-scoring": ApplicationScoring,
    "model-refresh": ModelRefresh,
    "current-risk": CurrentRisk,
    "daily-accuracy": DailyAccuracy,
    "frequent-items": FrequentItems,
    "pair-rules": PairRules,
    "receipt-suggestions": ReceiptSuggestions,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.run(args)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _loan_risk(args: argparse.Namespace) -> None:
    """Train on a loan table, evaluate on the holdout set and write the two risk lists."""
    spark = _create_session(args)
    preset = dataclasses.replace(
        PRESETS[args.model],
        list_by=args.list_by,
        single_file=not args.many_files,
        split_key=None if args.random_split else ID,
        split_weights=tuple(args.weights),
        split_seed=args.seed,
        raw_outputs=args.raw_outputs,
    )
    existing = nullcontext((args.table, args.database))
    with in_catalog(spark, args.data, args.table) if args.data else existing as (
        table,
        database,
    ):
        print(run_loan_risk(spark, table, args.out, preset, database))


def _release(args: argparse.Namespace) -> None:
    """Retrain with newly decided applications and promote the new model if it performs better."""
    spark = _create_session(args)
    decided_df, intake_df = map(spark.read.parquet, (args.decided, args.intake))
    retrain_and_release(
        decided_df, intake_df, ModelRegistry(spark, args.registry), args.version
    ).show()


def _roll_back(args: argparse.Namespace) -> None:
    """Roll back the live model to an earlier version."""
    version = ModelRegistry(_create_session(args), args.registry).roll_back(args.to)
    print(f"Version {version} is live.")


def _market_basket(args: argparse.Namespace) -> None:
    """Report frequent itemsets and association rules from basket text files."""
    report_df = run_market_basket(
        _create_session(args),
        args.path,
        args.min_support,
        args.min_confidence,
        args.style,
        args.strict,
    )
    if args.out:
        write_lines(report_df, "line", args.out)
    else:
        for row in report_df.toLocalIterator():
            print(row.line)


def _query(args: argparse.Namespace) -> None:
    """Run a built-in query on a directory of Parquet tables."""
    query = discover_queries()[args.name]
    if args.files and "out_dir" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} writes no files of its own.")
    result_df = query(
        _create_session(args),
        args.data,
        **({"out_dir": args.files} if args.files else {}),
    )
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=60)


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job on a directory of incoming Parquet files."""
    spark = _create_session(args)
    job_class = STREAM_JOBS[args.job]
    inputs = []
    if job_class in (ApplicationScoring, ReceiptSuggestions):
        if not args.history:
            raise SystemExit(f"{args.job} needs --history.")
        history_df = spark.read.parquet(args.history)
        inputs = [
            (
                history_df
                if job_class is ApplicationScoring
                else clean_baskets(history_df, "line")
            )
        ]
    job = job_class(spark, args.state, *inputs)
    job.start(args.source, args.batch_bytes, args.interval).awaitTermination()
    job.result().show(truncate=60)


def _list(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(args.master, args.hive)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lendcart", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as the catalog"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    loans = add_command("loan-risk", _loan_risk)
    loans.add_argument("table", help="catalog table of decided loans")
    loans.add_argument("out", help="folder for the lists risky and notRisky")
    loans.add_argument("--database", default="default")
    loans.add_argument(
        "--data", help="take TABLE.parquet from this folder instead of the catalog"
    )
    loans.add_argument("--model", choices=PRESETS, default="logistic")
    loans.add_argument(
        "--list-by", choices=["outcome", "prediction"], default="outcome"
    )
    loans.add_argument(
        "--many-files", action="store_true", help="write each list in parallel"
    )
    loans.add_argument(
        "--random-split", action="store_true", help="split rows, not loan ids"
    )
    loans.add_argument(
        "--weights",
        type=float,
        nargs=2,
        default=DEFAULT_WEIGHTS,
        metavar=("TRAIN", "TEST"),
    )
    loans.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="seed of the split"
    )
    loans.add_argument(
        "--raw-outputs", action="store_true", help="show the models' vectors"
    )

    release = add_command("release", _release)
    release.add_argument("decided", help="Parquet table of decided loans")
    release.add_argument("intake", help="Parquet table of submitted applications")
    release.add_argument("registry", help="folder of the model's versions")
    release.add_argument(
        "--version", type=int, required=True, help="its number, from 1"
    )

    rollback = add_command("roll-back", _roll_back)
    rollback.add_argument("registry", help="folder of the model's versions")
    rollback.add_argument(
        "--to", type=int, help="by default, the one that the live one replaced"
    )

    mining = add_command("market-basket", _market_basket)
    mining.add_argument(
        "path", help="text file, folder or glob with one basket per line"
    )
    mining.add_argument("--min-support", type=float, default=0.5)
    mining.add_argument("--min-confidence", type=float, default=0.5)
    mining.add_argument("--style", choices=RULE_FORMATS, default="tab")
    mining.add_argument(
        "--strict", action="store_true", help="fail if a line repeats an item"
    )
    mining.add_argument(
        "--out", help="write the report to this folder instead of printing it"
    )

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("data", help="folder that holds the tables as NAME.parquet")
    query.add_argument(
        "--out", help="write the result here as Parquet instead of showing it"
    )
    query.add_argument(
        "--files", help="folder for the query's own models, lists or state"
    )

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("source", help="folder that the feed's files arrive in")
    stream.add_argument(
        "state", help="folder for the checkpoint and results; reuse it to resume"
    )
    stream.add_argument(
        "--history", help="Parquet table of decided loans or of basket lines"
    )
    stream.add_argument(
        "--batch-bytes", type=int, default=BATCH_BYTES, help="most input per batch"
    )
    stream.add_argument(
        "--interval", help="such as '1 minute'; by default, catch up and stop"
    )

    add_command("list", _list)
    return parser
