"""Run the warehouse's streaming jobs and queries."""

import argparse
import inspect
import json
import logging
import signal
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from shoptide.catalog import JOBS, QUERIES
from shoptide.functions.times import as_date
from shoptide.session import build_session
from shoptide.sources.documents import DocumentStore
from shoptide.sources.kafka import KafkaSource
from shoptide.sources.keyed import KeyedTable, list_superseded_folders
from shoptide.streaming.activity import FirstLaunchJob
from shoptide.streaming.chains import Chain
from shoptide.streaming.export import KafkaExport
from shoptide.streaming.job import MAX_PRINTED_ROWS, StreamJob, finish
from shoptide.streaming.kafka_inputs import read_kafka_inputs
from shoptide.streaming.routing import ResumedRouter

# Parameters injected by the CLI; all others are exposed as options.
_INJECTED_PARAMS = ("spark", "data_dir")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv`` or on the command line."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shoptide").setLevel(logging.INFO)
    args.run(build_session(f"shoptide {getattr(args, 'name', args.command)}"), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each job and query."""
    epilog = "An argument @FILE stands for the lines of that file, which keeps passwords off the command line."
    parser = argparse.ArgumentParser(
        prog="shoptide", description=__doc__, epilog=epilog, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    jobs = _add_command(commands, "job", run_job).add_subparsers(
        dest="name", metavar="JOB", required=True
    )
    for name, job in JOBS.items():
        command = _add_target_command(jobs, name, job, required=["warehouse"])
        source_group = command.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--input", help="folder in which the input tables land"
        )
        if issubclass(job, StreamJob) and job not in (KafkaExport, ResumedRouter):
            source_group.add_argument(
                "--kafka", metavar="SERVERS", help="read the inputs from Kafka"
            )
            command.add_argument("--group", help="Kafka consumer group")
            offsets_help = 'where to start without a saved position, as {"topic": {"0": 42}} (default: at the end)'
            command.add_argument(
                "--offsets", type=json.loads, default={}, help=offsets_help
            )
            command.add_argument(
                "--records-per-batch",
                type=int,
                help="work a Kafka backlog off in such batches",
            )
        command.add_argument(
            "--checkpoint",
            help="folder of the saved position (default: inside the warehouse)",
        )
        command.add_argument(
            "--every", help="keep running, with a batch this often, such as '3 seconds'"
        )
        command.add_argument(
            "--files-per-batch",
            type=int,
            help="work a backlog off in batches of this many files",
        )

    queries = _add_command(commands, "query", run_query).add_subparsers(
        dest="name", metavar="QUERY", required=True
    )
    for name, query in QUERIES.items():
        command = _add_target_command(queries, name, query)
        command.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        command.add_argument(
            "--output",
            help="new folder for the result as Parquet (default: print its first rows)",
        )

    command = _add_command(commands, "dashboard", print_dashboard)
    command.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    command.add_argument(
        "--day", required=True, type=_parse_date_arg, help="the day, as yyyy-MM-dd"
    )

    command = _add_command(commands, "document", put_or_print_document)
    command.add_argument("index")
    command.add_argument("id")
    command.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    command.add_argument("--put", metavar="JSON", help="the document to store")

    for name, handler in ("compact", compact_table), ("superseded", print_superseded):
        _add_command(commands, name, handler).add_argument(
            "table", help="folder of a keyed table"
        )
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job or job pipeline, resuming from its last checkpoint."""
    job = JOBS[args.name](spark, **_get_target_kwargs(JOBS[args.name], args))
    if args.every:
        # Jobs are safe to interrupt at any point, so let Ctrl-C terminate the process.
        signal.signal(signal.SIGINT, signal.SIG_DFL)
    if isinstance(job, Chain):
        _run_chain(job, args)
    else:
        _run_stream_job(job, args)


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query and print the result or write it to Parquet."""
    result = QUERIES[args.name](
        spark, args.input, **_get_target_kwargs(QUERIES[args.name], args)
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_PRINTED_ROWS)


def print_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a day's totals and hourly device counts as JSON, from the stored first launches."""
    launch_job = FirstLaunchJob(spark, args.warehouse)
    hourly_counts: dict[str, dict[str, int]] = {"today": {}, "yesterday": {}}
    # Both results are safe to collect at any table size: two totals, and 24 hours for each of two days.
    for label, hour, device_count in sorted(launch_job.hours(args.day).collect()):
        hourly_counts[label][hour] = device_count
    totals = [row.asDict() for row in launch_job.totals(args.day).collect()]
    print(json.dumps({"totals": totals, "hours": hourly_counts}, ensure_ascii=False))


def put_or_print_document(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store a JSON document under an index and id, or print the stored one."""
    store = DocumentStore(spark, args.warehouse)
    if args.put is None:
        print(store.get(args.index, args.id) or "null")
    else:
        store.put(args.index, args.id, args.put)


def compact_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the large parts of a keyed table, skipping unchanged days. Safe while its job is running."""
    KeyedTable.open(spark, args.table).compact()


def print_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of a keyed table that new readers no longer need."""
    for folder in list_superseded_folders(spark, args.table):
        print(folder)


def _run_stream_job(job: StreamJob, args: argparse.Namespace) -> None:
    if args.input is None:
        streams = read_kafka_inputs(
            job,
            KafkaSource(args.kafka, args.group, args.offsets, args.records_per_batch),
        )
    else:
        streams = job.open(args.input, args.files_per_batch)
    finish(job.start(*streams, checkpoint=args.checkpoint, every=args.every))


def _run_chain(pipeline: Chain, args: argparse.Namespace) -> None:
    if args.every is None:
        pipeline.run(args.input, args.checkpoint, args.files_per_batch)
    else:
        with pipeline.live(
            args.input, args.every, args.checkpoint, args.files_per_batch
        ) as queries:
            finish(*queries)


def _add_command(commands, name: str, handler: Callable) -> argparse.ArgumentParser:
    command = commands.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    command.set_defaults(run=handler)
    return command


def _add_target_command(
    commands, name: str, target: Callable, required: Sequence[str] = ()
) -> argparse.ArgumentParser:
    """Add a subcommand for a job or query, using its docstring as help text and its parameters as options."""
    description = inspect.getdoc(target).replace("``", "")
    command = commands.add_parser(
        name,
        help=description.partition("\n")[0].replace("%", "%%"),
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    for parameter in _get_cli_parameters(target):
        command.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=parameter.name in required,
            default=parameter.default,
            help=(
                "folder of the stored tables"
                if parameter.name == "warehouse"
                else "default: %(default)s"
            ),
            **_argparse_kwargs(parameter.annotation),
        )
    return command


def _argparse_kwargs(annotation: object) -> dict:
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is Sequence:
        return {"nargs": "+"}
    accepted_types = get_args(annotation) or (annotation,)
    if Mapping in map(get_origin, accepted_types):
        return {"type": json.loads, "metavar": "JSON"}
    converters = {date: _parse_date_arg, int: int, float: float}
    return {
        "type": next(
            (
                converter
                for arg_type, converter in converters.items()
                if arg_type in accepted_types
            ),
            str,
        )
    }


def _parse_date_arg(text: str) -> date:
    try:
        return as_date(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a real date written as yyyy-MM-dd"
        ) from error


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(target).parameters.items()
        if name not in _INJECTED_PARAMS
    ]


def _get_target_kwargs(target: Callable, args: argparse.Namespace) -> dict:
    return {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_cli_parameters(target)
    }
