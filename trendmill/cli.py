"""Command-line interface to run the full study, run a single job, or watch a folder."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from trendmill.plans import (
    backtests,
    datasets,
    evaluation,
    features,
    indicators,
    ingest,
    intraday,
    selection,
    streams,
    study,
    training,
)
from trendmill.runtime import build_session
from trendmill.settings import CANDIDATE_FEATURES, FEATURES, N_FOLDS, UP_THRESHOLD
from trendmill.sources.csv_bars import read_downloads
from trendmill.sources.results import ResultStore
from trendmill.sources.tables import read_daily_bars
from trendmill.streaming.bars import DownloadFeed, SecondBarFeed, UpdateFeed
from trendmill.streaming.signals import CallFeed, IndicatorFeed, ScoreFeed

_JOB_MODULES = (
    ingest,
    indicators,
    features,
    intraday,
    datasets,
    selection,
    training,
    study,
    evaluation,
    backtests,
    streams,
)
_FEEDS = {
    "downloads": DownloadFeed,
    "updates": UpdateFeed,
    "second-bars": SecondBarFeed,
    "indicators": IndicatorFeed,
}
_FEEDS_WITH_HISTORY = {"scores": ScoreFeed, "calls": CallFeed}
_CLEANUP_INTERVAL_SECONDS = 60


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in ``trendmill.plans``, keyed by name.

    A job is a public function that takes ``data_dir`` and returns a DataFrame.
    """
    return {
        name: func
        for module in _JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in func.__annotations__
        and func.__annotations__["return"] is DataFrame
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:28}{inspect.getdoc(job)}")
        return
    if (
        options.command == "watch"
        and options.feed in _FEEDS_WITH_HISTORY
        and not options.data_dir
    ):
        parser.error(f"the feed {options.feed} needs --data-dir")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("trendmill").setLevel(logging.INFO)
    options.action(build_session(), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trendmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the jobs that 'run' accepts")

    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of input tables"
    )
    run_parser.set_defaults(action=_run)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument("output_dir")

    study_parser = subparsers.add_parser(
        "study", help="tune, fit and evaluate on a folder of CSV files"
    )
    study_parser.set_defaults(action=_study)
    study_parser.add_argument("input_dir")
    study_parser.add_argument("output_dir")
    study_parser.add_argument(
        "--backtest", action=argparse.BooleanOptionalAction, default=True
    )
    study_parser.add_argument(
        "--horizon", type=int, default=0, help="0: same day; 1: next day"
    )
    study_parser.add_argument("--threshold", type=float, default=UP_THRESHOLD)
    study_parser.add_argument("--folds", type=int, default=N_FOLDS)
    study_parser.add_argument(
        "--features", nargs="+", choices=CANDIDATE_FEATURES, default=FEATURES
    )

    score_parser = subparsers.add_parser(
        "score", help="score a folder of CSV files with a saved model"
    )
    score_parser.set_defaults(action=_score)
    score_parser.add_argument("model_dir")
    score_parser.add_argument("input_dir")
    score_parser.add_argument("output_dir")

    watch_parser = subparsers.add_parser(
        "watch", help="keep tables current from a folder of deliveries"
    )
    watch_parser.set_defaults(action=_watch)
    watch_parser.add_argument("feed", choices=[*_FEEDS, *_FEEDS_WITH_HISTORY])
    watch_parser.add_argument("inbox")
    watch_parser.add_argument("store_dir")
    watch_parser.add_argument(
        "--data-dir", help="the folder with the daily history, for scores and calls"
    )
    watch_parser.add_argument(
        "--every", help="such as '1 minute'; by default, stop when caught up"
    )
    watch_parser.add_argument("--files-per-batch", type=int)
    return parser


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, options.data_dir, options.output_dir)
    else:
        result_store = ResultStore(spark, options.output_dir)
        result_df = result_store.save(options.job, job(spark, options.data_dir))
    result_df.show()


def _study(spark: SparkSession, options: argparse.Namespace) -> None:
    design = study.StudyDesign(
        options.threshold, options.horizon, options.features, n_folds=options.folds
    )
    summary_df = study.run_study(
        spark, options.input_dir, options.output_dir, options.backtest, design
    )
    summary_df.show(truncate=False, vertical=True)


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    files_df = read_downloads(spark.read, options.input_dir)
    result_store = ResultStore(spark, options.output_dir)
    training.score_downloads(files_df, options.model_dir, result_store).show()


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.feed in _FEEDS:
        stream = _FEEDS[options.feed](spark, options.store_dir)
    else:
        history_df = read_daily_bars(spark, options.data_dir)
        stream = _FEEDS_WITH_HISTORY[options.feed](spark, history_df, options.store_dir)
    query = stream.start(options.inbox, options.every, options.files_per_batch)
    while not query.awaitTermination(_CLEANUP_INTERVAL_SECONDS):
        stream.sweep(options.inbox)
    stream.result().show()
