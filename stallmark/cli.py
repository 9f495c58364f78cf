"""Monthly seller scorecards from messy marketplace feeds."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stallmark.generator.feeds import ORDERS_PER_BLOCK, SyntheticMarketplace
from stallmark.plans import incremental
from stallmark.plans.checked_gold import build_and_check_gold
from stallmark.plans.end_to_end import STEPS, run_scorecard
from stallmark.plans.gold import GOLD_TABLE, SilverNames
from stallmark.plans.silver import LEGACY_SELLER_COUNT
from stallmark.registry import QUERIES
from stallmark.reports.answers import business_answers
from stallmark.serving.load import LoadReport, load_folder
from stallmark.serving.publish import merge_new_rows, publish_snapshot
from stallmark.serving.rollback import roll_back_loads
from stallmark.serving.summary import summary_name
from stallmark.session import build_session
from stallmark.sources.catalog import Namespace
from stallmark.sources.scratch import scratch_scope
from stallmark.streaming.layers import follow_csv_feeds
from stallmark.streaming.summary import REPORT_UPDATERS


def _ensure_namespace(spark: SparkSession, options: argparse.Namespace) -> Namespace:
    return Namespace.ensure(spark, options.namespace, options.location, options.format)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=False)


def _handle_load_report(report: LoadReport, options: argparse.Namespace) -> None:
    print(report)
    if report.loads_aborted:
        sys.exit(
            f"see {options.namespace}.load_history for the files that have bad records"
        )


def generate(options: argparse.Namespace) -> None:
    """Write four synthetic CSV feeds with known defects."""
    SyntheticMarketplace(build_session(), options.orders, options.sellers).write(
        options.folder
    ).show()


def run(options: argparse.Namespace) -> None:
    """Take raw CSV feeds to the served scorecard and its reports. Run it again to resume after a stop."""
    namespace = _ensure_namespace(build_session(), options)
    steps = run_scorecard(
        options.folder, namespace, options.stop_after, options.legacy_sellers
    )
    print("steps run:", ", ".join(steps) or "none")


def gold(options: argparse.Namespace) -> None:
    """Rebuild the scorecard from silver tables of any namespace, and check it against them month by month."""
    names = (
        SilverNames(*(f"{options.silver}.{name}" for name in SilverNames()))
        if options.silver
        else SilverNames()
    )
    _write_or_show(
        build_and_check_gold(
            _ensure_namespace(build_session(), options), names
        ).orderBy("month"),
        options.output,
    )


def follow(options: argparse.Namespace) -> None:
    """Apply only the new CSV files of the feeds to the silver tables and the scorecard."""
    follow_csv_feeds(
        options.folder, _ensure_namespace(build_session(), options), options.every
    ).awaitTermination()


def compact(options: argparse.Namespace) -> None:
    """Fold the order versions and ledger entries that `follow` has appended. No figure changes."""
    incremental.compact(_ensure_namespace(build_session(), options))


def publish(options: argparse.Namespace) -> None:
    """Export the stored scorecard as a named snapshot, load it once and merge it into the summary."""
    namespace = _ensure_namespace(build_session(), options)
    _handle_load_report(
        publish_snapshot(namespace, namespace.read(GOLD_TABLE), options.snapshot),
        options,
    )


def load(options: argparse.Namespace) -> None:
    """Append the new files of a staging folder to the serving table. Fails if a load is aborted."""
    _handle_load_report(
        load_folder(_ensure_namespace(build_session(), options), options.folder),
        options,
    )


def refresh(options: argparse.Namespace) -> None:
    """Merge the new rows of the serving table into the summary."""
    merge_new_rows(
        _ensure_namespace(build_session(), options), options.report, options.every
    )


def withdraw(options: argparse.Namespace) -> None:
    """Take the loads of a period out of the serving table, and repair the summary."""
    print(
        "rows withdrawn:",
        roll_back_loads(
            _ensure_namespace(build_session(), options), options.since, options.until
        ),
    )


def answers(options: argparse.Namespace) -> None:
    """Answer the four business questions from the stored summary."""
    spark = build_session()
    for question, rows in business_answers(
        spark, summary_name(_ensure_namespace(spark, options))
    ).items():
        print(question)
        _write_or_show(rows, options.output and f"{options.output}/{question}")


def query(options: argparse.Namespace) -> None:
    """Run one query on a folder of archived tables."""
    job = QUERIES[options.name]
    parameters = list(inspect.signature(job).parameters.values())[2:]
    defaults = {parameter.name: parameter.default for parameter in parameters}
    given = dict(
        options.set, **({"namespace": options.namespace} if options.namespace else {})
    )
    if unknown := given.keys() - defaults.keys():
        sys.exit(
            f"{options.name} does not take {', '.join(sorted(unknown))}; it takes {list(defaults)}"
        )
    spark = build_session()
    arguments = {
        name: int(text) if isinstance(defaults[name], int) else text
        for name, text in given.items()
    }
    if options.namespace:
        arguments["namespace"] = _ensure_namespace(spark, options)
    _write_or_show(job(spark, options.folder, **arguments), options.output)


def queries(_options: argparse.Namespace) -> None:
    """List the queries."""
    for name, job in QUERIES.items():
        print(f"{name:<33}{inspect.getdoc(job).splitlines()[0]}")


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stallmark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    commands = {}
    on_tables = [run, gold, follow, compact, publish, load, refresh, withdraw, answers]
    for command in (generate, *on_tables, query, queries):
        commands[command] = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        commands[command].set_defaults(command=command)

    def option(users: list, *names: str, **settings) -> None:
        for command in users:
            commands[command].add_argument(*names, **settings)

    option(
        [query],
        "name",
        choices=QUERIES,
        metavar="name",
        help="one of those that `queries` lists",
    )
    option([query], "folder", help="holds the archived Parquet tables")
    option(
        [generate, run, follow], "folder", help="holds one folder of CSV files per feed"
    )
    option(
        [publish],
        "snapshot",
        help="a name for this state of the scorecard, such as the date",
    )
    option([load], "folder", help="holds the staged exports")
    option([withdraw], "since", help="the first moment of the period, in UTC")
    option([withdraw], "until", help="the first moment after it")
    option(on_tables, "--namespace", required=True, help="the tables' catalog schema")
    option(
        [query],
        "--namespace",
        help="the catalog schema for the tables that the query stores",
    )
    option([*on_tables, query], "--location", help="the folder of a new namespace")
    option(
        [*on_tables, query],
        "--format",
        help="the table format of a new namespace; parquet by default",
    )
    option(
        [gold],
        "--silver",
        help="the catalog schema of the silver tables, if it is another",
    )
    option(
        [follow, refresh],
        "--every",
        help="keep running, and look for new files at an interval such as '1 hour'",
    )
    option([generate], "--orders", type=int, default=ORDERS_PER_BLOCK)
    option([generate], "--sellers", type=int, default=LEGACY_SELLER_COUNT)
    option([run], "--stop-after", choices=STEPS, default=STEPS[-1])
    option(
        [run],
        "--legacy-sellers",
        type=int,
        default=LEGACY_SELLER_COUNT,
        help="for orders that name no seller",
    )
    option(
        [refresh],
        "--report",
        action="append",
        default=[],
        choices=REPORT_UPDATERS,
        help="keep this current too",
    )
    option(
        [query],
        "--set",
        action="append",
        default=[],
        type=_assignment,
        metavar="NAME=VALUE",
    )
    option(
        [gold, answers, query],
        "--output",
        help="a new folder for all rows as Parquet; else the first are shown",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stallmark").setLevel(logging.INFO)
    with scratch_scope():
        options.command(options)
