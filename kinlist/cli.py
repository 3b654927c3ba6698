"""Command-line interface. Cluster configuration is left to ``spark-submit``."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlist import queries
from kinlist.operators.als import Model
from kinlist.operators.segmentation import N_SEGMENTS
from kinlist.plans import incremental, intake, nightly, reports, training
from kinlist.plans.inputs import Inputs
from kinlist.plans.serving import Serving
from kinlist.runtime import SESSION_SETTINGS, checkpoint
from kinlist.settings import GRADE_CODES, AlsParams, ServingRules
from kinlist.sources import published, stores
from kinlist.sources.extracts import ExtractError, open_extracts
from kinlist.sources.keyed_table import KeyedTable
from kinlist.sources.layout import MULTI_LINE_EXTRACTS, RunFolders, run_date_after
from kinlist.sources.run_log import RunLog
from kinlist.sources.tables import EXTRACT_COLUMNS, SCHEMAS, read_table, stream_table
from kinlist.streaming import jobs

MAX_DISPLAY_ROWS = 50

RULE_FLAGS = {
    "numeric_bound": "compare segment ids with the bound as numbers, not as text",
    "passed_first": "start from the latest passed item, not from the latest item",
    "own_grade_only": "serve users in their own grades only",
    "distinct_items": "list an item once, not once per topic",
    "approximate": "search models through an index, which may miss a few items",
}
STREAMS = {
    "distinct-usage": jobs.DistinctUsage,
    "segment-activity": jobs.SegmentActivity,
    "latest-items": jobs.LatestItems,
    "group-ratings": jobs.GroupRatings,
    "lists": jobs.LiveLists,
}
MERGES = ("ratings", "latest-items", "lists")
STORES = {
    "ratings": incremental.StoredRatings,
    "latest-items": incremental.StoredLatestItems,
    "lists": partial(incremental.StoredLists, serving=None),
    "usage": incremental.StoredUsage,
    **{f"streamed-{name}": job for name, job in STREAMS.items()},
}
# Parameters of the built-in queries that can be set from the command line.
QUERY_OPTIONS = ("base", "run_date", "last_run", "cutoff", "run_dates")


class CheckFailed(Exception):
    """Raised when a status or audit check finds that a run is unfinished or invalid."""


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating a session if needed."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"kinlist {args.command}").config(
        map=SESSION_SETTINGS
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    try:
        args.run(spark, args)
    except (CheckFailed, ExtractError, ValueError) as error:
        parser.exit(1, f"kinlist: {error}\n")


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``kinlist.queries`` that take ``data_dir``, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and function.__module__ == module.name
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    run = nightly.NightlyRun(
        spark, _folders(args), resume=args.resume, **_build_run_options(spark, args)
    )
    run.complete(args.wave_size)
    run.log.entries("rejected").show(MAX_DISPLAY_ROWS)


def _largest(spark: SparkSession, args: argparse.Namespace) -> None:
    nightly.publish_largest_segments(
        spark, **asdict(_folders(args)), **_build_run_options(spark, args)
    )


def _rerun(spark: SparkSession, args: argparse.Namespace) -> None:
    options = asdict(_folders(args)) | _build_run_options(spark, args)
    nightly.rerun_segment(
        spark, segment_id=args.segment, list_length=args.list_length, **options
    )


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    log = RunLog(spark, _folders(args))
    log.history().orderBy("attempt").show(MAX_DISPLAY_ROWS, truncate=False)
    _require_finished(log)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    folders = _folders(args)
    _require_finished(RunLog(spark, folders))
    inputs = Inputs.from_extracts(
        spark, replace(folders, run_date=args.against or args.run_date)
    )
    lists = published.read_packed_lists(spark, folders)
    report = reports.audit_lists(
        lists, Serving(inputs, _build_serving_rules(args), chosen=F.lit(True))
    )
    violations = checkpoint(report.filter("n_outdated + n_taken + n_not_allowed > 0"))
    if n_violations := violations.count():
        violations.orderBy("segment_id", "grade").show(MAX_DISPLAY_ROWS)
        raise CheckFailed(f"The lists of {n_violations} work items break the rules")


def _require_finished(log: RunLog) -> None:
    if not log.has("finished"):
        raise CheckFailed(f"Run date {log.folders.run_date} has not finished")


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    folders = _folders(args)
    serving = Serving(Inputs.from_extracts(spark, folders), _build_serving_rules(args))
    training.train_and_store(serving, folders, _build_als_params(args)).show(
        MAX_DISPLAY_ROWS
    )


def _segment(spark: SparkSession, args: argparse.Namespace) -> None:
    folders = _folders(args)
    inputs = Inputs.from_extracts(
        spark, folders, "usage_log", "item_topic", "topic_catalog"
    )
    users = training.write_segment_extract(inputs, folders, args.segments)
    users.groupBy("segment_no").count().orderBy("segment_no").show(MAX_DISPLAY_ROWS)


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    folders = _folders(args)
    records = {
        table: extract.records
        for table, extract in open_extracts(spark, folders).items()
    }
    report = intake.validate_tables(spark, records, folders)
    report.orderBy("table_name", "verdict").show(MAX_DISPLAY_ROWS)


def _take_in_usage(spark: SparkSession, args: argparse.Namespace) -> None:
    report = intake.ingest_and_profile_usage(spark, _folders(args))
    report.orderBy("verdict", F.desc("period")).show(MAX_DISPLAY_ROWS)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = Inputs.from_parquet(spark, args.data_dir)
    match args.table:
        case "ratings":
            store = incremental.StoredRatings(spark, args.folder)
        case "latest-items":
            store = incremental.StoredLatestItems(spark, args.folder, args.passed_first)
        case "lists":
            store = incremental.StoredLists(
                spark, args.folder, Serving(inputs, _build_serving_rules(args))
            )
    if args.since is None:
        store.rebuild(inputs)
    elif store.table.exists():
        store.catch_up(inputs, args.since)
    else:
        raise ValueError(
            f"There is no table at {args.folder}; build it first, without --since"
        )


def _merge_usage(spark: SparkSession, args: argparse.Namespace) -> None:
    store = incremental.StoredUsage(spark, args.folder)
    if not store.table.exists():
        store.rebuild(read_table(spark, args.data_dir, "usage_log"))
    store.merge(read_table(spark, args.data_dir, "usage_lines"))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = Inputs.from_parquet(spark, args.data_dir)
    usage_log = stream_table(spark, f"{args.inbox}/usage_log", "usage_log")
    job = STREAMS[args.job](spark, args.folder, args.interval)
    match args.job:
        case "latest-items":
            query = job.start(usage_log, args.passed_first)
        case "lists":
            taken_log = stream_table(spark, f"{args.inbox}/taken_log", "taken_log")
            query = job.start(
                usage_log, taken_log, Serving(inputs, _build_serving_rules(args))
            )
        case _:
            query = job.start(usage_log, inputs)
    query.awaitTermination()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    for table in vars(STORES[args.kind](spark, args.folder)).values():
        if isinstance(table, KeyedTable):
            table.compact()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = get_named_queries()[args.name]
    options = {name: value for name in QUERY_OPTIONS if (value := getattr(args, name))}
    if unknown := options.keys() - inspect.signature(query).parameters.keys():
        raise ValueError(f"{args.name} takes no {', '.join(sorted(unknown))}")
    result = query(spark, args.data_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS)


def _folders(args: argparse.Namespace) -> RunFolders:
    return RunFolders(args.base, args.run_date, tuple(args.multi_line))


def _build_serving_rules(args: argparse.Namespace) -> ServingRules:
    return ServingRules(
        list_length=args.list_length,
        segment_bound=args.segment_bound,
        vector_width=args.width,
        grade_codes={
            grade: getattr(args, f"grade_{grade}_codes") for grade in GRADE_CODES
        },
        **{name: getattr(args, name) for name in RULE_FLAGS},
    )


def _build_als_params(args: argparse.Namespace) -> AlsParams:
    return AlsParams(args.width, args.iterations, args.penalty, args.seed)


def _build_run_options(spark: SparkSession, args: argparse.Namespace) -> dict:
    item_vectors = None
    if args.models_of:
        factors = stores.load_factors(spark, RunFolders(args.base, args.models_of))
        item_vectors = Model.from_factors(factors).items
    elif args.item_vectors:
        item_vectors = spark.read.schema(SCHEMAS["item_vectors"]).parquet(
            args.item_vectors
        )
    return {
        "rules": _build_serving_rules(args),
        "params": _build_als_params(args),
        "item_vectors": item_vectors,
    }


def _count(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a number of at least 1")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    run_options, rule_options, als_options, model_options = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    run_options.add_argument(
        "base", help="folder below which a run finds its inputs and puts its output"
    )
    run_options.add_argument(
        "--run-date",
        default=run_date_after(date.today()),
        help="yyyyMMdd; default: tomorrow",
    )
    run_options.add_argument(
        "--multi-line",
        nargs="*",
        choices=EXTRACT_COLUMNS,
        default=MULTI_LINE_EXTRACTS,
        metavar="TABLE",
        help=f"extracts whose records may span lines; default: {' '.join(MULTI_LINE_EXTRACTS)}",
    )
    rule_options.add_argument(
        "--list-length", type=int, default=ServingRules.list_length
    )
    rule_options.add_argument(
        "--segment-bound", type=int, default=ServingRules.segment_bound
    )
    rule_options.add_argument(
        "--width", type=int, default=AlsParams.width, help="numbers per vector"
    )
    for name, help_text in RULE_FLAGS.items():
        rule_options.add_argument(
            f"--{name.replace('_', '-')}", action="store_true", help=help_text
        )
    for grade, codes in GRADE_CODES.items():
        rule_options.add_argument(
            f"--grade-{grade}-codes",
            type=lambda text: tuple(text.split(",")),
            default=codes,
            metavar="CODES",
            help=f"catalog codes that grade {grade} allows; default: {','.join(codes)}",
        )
    als_options.add_argument("--iterations", type=int, default=AlsParams.iterations)
    als_options.add_argument("--penalty", type=float, default=AlsParams.penalty)
    als_options.add_argument("--seed", type=int, default=AlsParams.seed)
    model_source = model_options.add_mutually_exclusive_group()
    model_source.add_argument(
        "--models-of", metavar="DATE", help="serve the models saved by 'train'"
    )
    model_source.add_argument(
        "--item-vectors", metavar="PATH", help="serve this Parquet table's vectors"
    )

    parser = argparse.ArgumentParser(
        prog="kinlist", description="Item-similarity recommendations"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, description: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    serving_options = run_options, rule_options, als_options, model_options
    nightly_parser = add_command(
        "nightly",
        _nightly,
        "publish a run date's lists from its extracts",
        *serving_options,
    )
    nightly_parser.add_argument(
        "--resume", action="store_true", help="keep what a stopped run completed"
    )
    nightly_parser.add_argument(
        "--wave-size", type=_count, help="publish this many work items at a time"
    )
    add_command(
        "largest",
        _largest,
        "add the largest segment, which a night skips",
        *serving_options,
    )
    rerun_parser = add_command(
        "rerun", _rerun, "replace the published lists of one segment", *serving_options
    )
    rerun_parser.add_argument("segment")
    add_command(
        "status",
        _status,
        "show a run date's attempts; fail unless it finished",
        run_options,
    )
    audit_parser = add_command(
        "audit",
        _audit,
        "fail if published lists break the rules",
        run_options,
        rule_options,
    )
    audit_parser.add_argument(
        "--against", metavar="DATE", help="judge by the extracts of this run date"
    )

    add_command(
        "train",
        _train,
        "train and save a run date's models",
        run_options,
        rule_options,
        als_options,
    )
    segment_parser = add_command(
        "segment",
        _segment,
        "cluster users and deliver the segment extract",
        run_options,
    )
    segment_parser.add_argument(
        "--segments", type=_count, default=N_SEGMENTS, help="how many to form"
    )
    add_command(
        "validate",
        _validate,
        "store good extract rows and quarantine the others",
        run_options,
    )
    add_command(
        "take-in-usage",
        _take_in_usage,
        "account for every line of the usage extract",
        run_options,
    )

    merge_parser = add_command(
        "merge",
        _merge,
        "build a stored table, or apply newer log rows to it",
        rule_options,
    )
    merge_parser.add_argument("table", choices=MERGES)
    merge_parser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="day of the last run; default: build anew",
    )
    merge_usage_parser = add_command(
        "merge-usage", _merge_usage, "merge raw usage lines into a stored table"
    )
    for command_parser in (merge_parser, merge_usage_parser):
        command_parser.add_argument("data_dir", help="folder of the Parquet tables")
        command_parser.add_argument("folder", help="where the table is stored")

    stream_parser = add_command(
        "stream",
        _stream,
        "keep a stored table current as log files arrive",
        rule_options,
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("data_dir", help="folder of the static Parquet tables")
    stream_parser.add_argument(
        "inbox", help="folder whose usage_log/ and taken_log/ receive the files"
    )
    stream_parser.add_argument(
        "folder", help="where the job keeps its table and its progress"
    )
    stream_parser.add_argument(
        "--interval", help="such as '5 minutes'; default: catch up and stop"
    )

    compact_parser = add_command(
        "compact", _compact, "fold the changes of a merged or streamed table"
    )
    compact_parser.add_argument("kind", choices=STORES)
    compact_parser.add_argument(
        "folder", help="the folder that the merge or the stream was given"
    )

    query_parser = add_command(
        "query", _query, "run a ready-made query over a folder of Parquet tables"
    )
    query_parser.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="new Parquet folder; default: show the first rows"
    )
    query_parser.add_argument(
        "--base", help="where the query stores tables; default: a scratch folder"
    )
    query_parser.add_argument("--run-date", help="yyyyMMdd under which it stores them")
    date_kwargs = {"type": date.fromisoformat, "metavar": "DAY"}
    query_parser.add_argument(
        "--last-run",
        help="day of the earlier run, for merges and changes",
        **date_kwargs,
    )
    query_parser.add_argument(
        "--cutoff", help="day at which a backtest cuts the logs", **date_kwargs
    )
    query_parser.add_argument(
        "--run-dates", nargs="+", help="days that a backfill covers", **date_kwargs
    )
    return parser
