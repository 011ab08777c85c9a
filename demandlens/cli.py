"""Run demandlens jobs, streams and queries from the command line."""

import argparse
import inspect
import logging
import tomllib
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from demandlens import schemas
from demandlens.operators.portfolios import Portfolios
from demandlens.operators.warehouse import standard_range
from demandlens.plans import history, intake, loads, refresh
from demandlens.plans.correction import correct_reports
from demandlens.plans.cycle import STAGES, MonthlyCycle
from demandlens.plans.drilldown import look_up_items
from demandlens.plans.report import Publication
from demandlens.queries import catalog
from demandlens.session import cluster_session, local_session
from demandlens.settings import DEFAULT_SETTINGS, SCORED_MONTHS, Settings
from demandlens.sources import database
from demandlens.sources.csv_extracts import read_csv_lines
from demandlens.sources.dated import write_in_time_order
from demandlens.sources.inputs import Inputs, read_subscription_sheets
from demandlens.sources.stores import ExtractStore, ReviewStore, open_monthly_table
from demandlens.sources.table import Table
from demandlens.sources.workspace import scratch_space
from demandlens.streaming import demand, usage
from demandlens.streaming.runner import read_inbox

Command = Callable[[SparkSession, Namespace], None]

_OPTIONS = {
    "name": {
        "choices": list(catalog()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--tables": {
        "required": True,
        "help": "folder with the input tables as <name>.parquet",
    },
    "--table": {
        "required": True,
        "help": "folder of a table that a job or stream wrote",
    },
    "--output": {"required": True, "help": "folder to write to"},
    "--run-date": {
        "required": True,
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
    },
    "--first-run": {
        "required": True,
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
    },
    "--store": {"help": "extract store to read in place of the table demand_extracts"},
    "--history": {"help": "history table to keep in step with what is published"},
    "--reviews": {"required": True, "help": "folder to which reviews were published"},
    "--portfolio": {"required": True, "type": int, "metavar": "ID"},
    "--items": {"required": True, "nargs": "+", "metavar": "ITEM"},
    "--sheet-files": {"help": "CSV sheets to read in place of the table subscriptions"},
    "--buckets": {
        "type": int,
        "help": "0 for none (default: as many as the rows call for)",
    },
    "--settings": {
        "type": Settings.from_file,
        "default": DEFAULT_SETTINGS,
        "metavar": "FILE.toml",
    },
    "--last-stage": {
        "choices": STAGES,
        "default": STAGES[-1],
        "help": "stop after this stage",
    },
    "--portfolios": {
        "type": int,
        "nargs": "+",
        "metavar": "ID",
        "help": "serve only these",
    },
    "--sheets": {
        "nargs": "+",
        "metavar": "NAME",
        "help": "serve only these subscription sheets",
    },
    "--files": {"required": True, "help": "file, folder or glob pattern"},
    "--dataset": {
        "required": True,
        "help": "the name under which a delivery is stored",
    },
    "--names": {
        "type": lambda path: tomllib.loads(Path(path).read_text(encoding="utf-8")),
        "default": schemas.SOURCE_NAMES,
        "metavar": "FILE.toml",
        "help": "other headings than the planning system's, e.g. actual = 'Orders'",
    },
    "--connection": {
        "required": True,
        "type": database.Connection.from_file,
        "metavar": "FILE.ini",
    },
    "--slices": {
        "type": int,
        "default": database.DEFAULT_SLICES,
        "help": "parallel reads (default: %(default)s)",
    },
    "--inbox": {
        "required": True,
        "help": "folder to which Parquet files are delivered",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, e.g. '1 minute'; else catch up and stop",
    },
    "--save": {
        "metavar": "FOLDER",
        "help": "write the result as Parquet in place of showing it",
    },
}
_REVIEW_OPTIONS = (
    "--tables",
    "--output",
    "--run-date",
    "--store",
    "--history",
    "--settings",
)
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    parser = argparse.ArgumentParser(prog="demandlens", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("demandlens").setLevel(logging.INFO)
    args.run(local_session(args.local) if args.local else cluster_session(), args)


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


@_register_command(
    "cycle", "--tables", "--output", "--run-date", "--last-stage", "--settings"
)
def _run_monthly_cycle(spark: SparkSession, args: Namespace) -> None:
    """Run or resume the full month-end pipeline, from warehouse to outbox."""
    cycle = MonthlyCycle(
        Inputs(spark, args.tables), args.run_date, args.output, args.settings
    )
    print(
        "Stages run:",
        ", ".join(cycle.run(args.last_stage)) or "none, all were finished",
    )
    if "ledger" in cycle.finished_stages():
        cycle.ledger().groupBy("status").count().orderBy("status").show()


@_register_command("pull", "--connection", "--output", "--run-date", "--slices")
def _ingest_database(spark: SparkSession, args: Namespace) -> None:
    """Copy dimensions and the standard date range of facts from a SQL database to a new folder."""
    date_range = standard_range(args.run_date)
    partitioning = database.Slices("sales_date", *date_range, args.slices)
    tables = {
        "warehouse_facts": database.read_warehouse(
            spark, args.connection, *date_range, partitioning
        )
    }
    for name in database.DIMENSIONS:
        tables[name] = database.read_dimension(
            spark, args.connection, name, args.slices
        )
    for name, df in tables.items():
        df.write.parquet(Inputs(spark, args.output).path(name))


@_register_command("check-inputs", "--tables")
def _check_inputs(spark: SparkSession, args: Namespace) -> None:
    """Validate the schema in every input file's Parquet footer and report mismatches."""
    layouts = list(Inputs(spark, args.tables).layouts())
    for name, layout, errors in layouts:
        status = (
            f"{'; '.join(errors)}, first in {layout.first_file}" if errors else "fine"
        )
        print(f"{name}: files {layout.files}, rows {layout.rows}: {status}")
    if not layouts or any(errors for *_, errors in layouts):
        raise SystemExit(f"the inputs in {args.tables} cannot be used")


@_register_command("import-extracts", "--files", "--names", "--output")
def _import_extracts(spark: SparkSession, args: Namespace) -> None:
    """Import <dataset>.parquet extracts into the extract store, overwriting those datasets."""
    intake.import_extracts(spark, args.files, args.output, args.names)


@_register_command("refresh", "--tables", "--output", "--run-date")
def _refresh_extracts(spark: SparkSession, args: Namespace) -> None:
    """Refresh the extract store from the warehouse."""
    refresh.refresh_extracts(Inputs(spark, args.tables), args.run_date, args.output)


@_register_command("cluster", "--table", "--buckets")
def _bucket_extracts(spark: SparkSession, args: Namespace) -> None:
    """Enable bucketing by series on an extract store so that reviews avoid a shuffle."""
    ExtractStore(spark, args.table).cluster(args.buckets)


@_register_command("sort-facts", "--tables", "--output")
def _sort_facts(spark: SparkSession, args: Namespace) -> None:
    """Copy the facts to a new folder, sorted by time so that reloads scan fewer files."""
    facts = Inputs(spark, args.tables).warehouse_facts
    target = Inputs(spark, args.output)
    write_in_time_order(
        facts, target.path("warehouse_facts"), "sales_date", "loaded_at"
    )


@_register_command("reload", "--tables", "--output")
def _reload_changed_months(spark: SparkSession, args: Namespace) -> None:
    """Rebuild only the months of the extract store affected by newly loaded facts."""
    inputs = Inputs(spark, args.tables)
    store = ExtractStore(spark, args.output)
    facts = inputs.dated("warehouse_facts")
    rebuilt_months = refresh.reload_late_months(
        facts, *refresh.open_star(inputs), store
    )
    print("Dataset months rebuilt:", len(rebuilt_months))


@_register_command(
    "report",
    "--tables",
    "--output",
    "--run-date",
    "--store",
    "--portfolios",
    "--settings",
)
def _publish_reports(spark: SparkSession, args: Namespace) -> None:
    """Publish a month's lists, trends and report documents."""
    _build_publication(spark, args, portfolio_ids=args.portfolios).publish_report()


@_register_command(
    "distribute",
    "--tables",
    "--output",
    "--run-date",
    "--store",
    "--sheets",
    "--settings",
)
def _distribute_reports(spark: SparkSession, args: Namespace) -> None:
    """Publish a month's report documents and queue one message for each."""
    _build_publication(spark, args, sheets=args.sheets).distribute()


@_register_command("review-sheets", "--files", *_REVIEW_OPTIONS)
def _review_sheets(spark: SparkSession, args: Namespace) -> None:
    """Generate reports and outbox messages from CSV subscription sheets."""
    inputs = Inputs(spark, args.tables)
    options = (args.store, args.settings, args.history)
    intake.review_sheets(inputs, args.files, args.run_date, args.output, *options)


@_register_command("review-delivery", "--files", "--dataset", *_REVIEW_OPTIONS)
def _review_delivery(spark: SparkSession, args: Namespace) -> None:
    """Ingest a batch of CSV extracts as one dataset and review it for every portfolio."""
    inputs = Inputs(spark, args.tables)
    paths = (_store_path(args), args.output)
    with scratch_space(spark):
        lines = read_csv_lines(spark, args.files)
        options = (args.settings, args.history)
        intake.review_delivery(
            inputs, lines, args.dataset, args.run_date, *paths, *options
        )


@_register_command("correct", "--sheet-files", *_REVIEW_OPTIONS)
def _apply_corrections(spark: SparkSession, args: Namespace) -> None:
    """Reload late-arriving facts and republish only the affected portfolios."""
    inputs = Inputs(spark, args.tables)
    paths = (_store_path(args), args.output)
    if args.sheet_files:
        inputs = intake.with_sheets(inputs, args.sheet_files, args.output)
    published = correct_reports(
        inputs, args.run_date, *paths, args.settings, args.history
    )
    print("Portfolios published:", published.count())


@_register_command("drill-down", "--reviews", "--run-date", "--portfolio", "--items")
def _drill_down(spark: SparkSession, args: Namespace) -> None:
    """Show monthly orders and forecasts for the given items from a published review."""
    review = ReviewStore(spark, args.reviews, args.run_date)
    trends = look_up_items(review, [(args.portfolio, item) for item in args.items])
    max_rows = len(args.items) * len(SCORED_MONTHS.offsets())
    trends.orderBy("item", "month").show(max_rows, truncate=False)


@_register_command(
    "history", "--tables", "--output", "--run-date", "--store", "--settings"
)
def _update_history(spark: SparkSession, args: Namespace) -> None:
    """Merge the last closed month's item metrics into the history table."""
    inputs = Inputs(spark, args.tables)
    history.update_history(
        inputs, args.run_date, args.output, args.store, args.settings
    )


@_register_command(
    "backfill",
    "--tables",
    "--output",
    "--first-run",
    "--run-date",
    "--store",
    "--settings",
)
def _backfill_history(spark: SparkSession, args: Namespace) -> None:
    """Backfill the history table by replaying monthly runs from the first run to the run date."""
    inputs = Inputs(spark, args.tables)
    date_range = (args.first_run, args.run_date)
    history.backfill_history(
        inputs, *date_range, args.output, args.store, args.settings
    )


@_register_command("load-subscriptions", "--files", "--output")
def _load_subscriptions(spark: SparkSession, args: Namespace) -> None:
    """Load and validate CSV subscription sheets, and show rejection counts by reason."""
    result = loads.load_subscriptions(
        read_subscription_sheets(spark, args.files), args.output
    )
    result.rejected.read().groupBy("problem").count().orderBy("problem").show()


@_register_command("load-csv", "--files", "--output")
def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load extracts from CSV files, quarantining malformed lines."""
    result = loads.load_csv_extracts(read_csv_lines(spark, args.files), args.output)
    print(
        "Lines:",
        ", ".join(
            f"{count} {outcome}" for outcome, count in result.line_counts.items()
        ),
    )


@_register_command("load-usage", "--tables", "--output")
def _load_usage(spark: SparkSession, args: Namespace) -> None:
    """Append new report interactions to the usage log."""
    usage_log = loads.open_usage_log(spark, args.output)
    loads.append_usage(Inputs(spark, args.tables).report_interactions, usage_log)


@_register_command("stream-extracts", "--inbox", "--tables", "--output", "--every")
def _stream_extracts(spark: SparkSession, args: Namespace) -> None:
    """Update a table of all extracts from a stream of warehouse facts."""
    facts = read_inbox(spark, args.inbox, schemas.WAREHOUSE_FACTS)
    star_schema = refresh.open_star(Inputs(spark, args.tables))
    table = ExtractStore(spark, args.output)
    demand.stream_extracts(facts, *star_schema, table, args.every).awaitTermination()


@_register_command(
    "stream-totals", "--inbox", "--tables", "--output", "--run-date", "--every"
)
def _stream_totals(spark: SparkSession, args: Namespace) -> None:
    """Update monthly portfolio totals from a stream of extract rows."""
    extracts = read_inbox(spark, args.inbox, schemas.DEMAND_EXTRACTS)
    portfolios = Portfolios.from_subscriptions(Inputs(spark, args.tables).subscriptions)
    table = open_monthly_table(spark, args.output)
    query = demand.stream_portfolio_totals(
        extracts, portfolios, args.run_date, table, args.every
    )
    query.awaitTermination()


@_register_command(
    "stream-alerts",
    "--inbox",
    "--tables",
    "--output",
    "--run-date",
    "--every",
    "--settings",
)
def _stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Update the bias alerts table from a stream of warehouse facts."""
    facts = read_inbox(spark, args.inbox, schemas.WAREHOUSE_FACTS)
    products = Inputs(spark, args.tables).dim_product
    table = Table(spark, args.output)
    options = (args.settings, args.every)
    query = demand.stream_bias_alerts(facts, products, args.run_date, table, *options)
    query.awaitTermination()


@_register_command("stream-usage", "--inbox", "--output", "--every")
def _stream_usage(spark: SparkSession, args: Namespace) -> None:
    """Update the usage log, daily counts and sessions from a stream of report interactions."""
    events = read_inbox(spark, args.inbox, schemas.REPORT_INTERACTIONS)
    jobs = {
        "log": (usage.stream_usage_log, loads.open_usage_log),
        "daily": (usage.stream_daily_usage, usage.open_daily_usage),
        "sessions": (usage.stream_usage_sessions, usage.open_usage_sessions),
    }
    active_queries = [
        start_query(events, open_table(spark, f"{args.output}/{name}"), args.every)
        for name, (start_query, open_table) in jobs.items()
    ]
    # Poll the queries in turn so that a failure in any of them is raised.
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(1)
        ]


@_register_command("query", "name", "--tables", "--run-date", "--save")
def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Show or save the result of a predefined query."""
    query = catalog()[args.name]
    query_kwargs = (
        {"run_date": args.run_date}
        if "run_date" in inspect.signature(query).parameters
        else {}
    )
    result = query(spark, args.tables, **query_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


@_register_command("export", "--table", "--output")
def _export_table(spark: SparkSession, args: Namespace) -> None:
    """Export a table's current snapshot to a new folder as plain Parquet for use by other tools."""
    Table(spark, args.table).read().write.parquet(args.output)


@_register_command("superseded", "--table")
def _list_superseded_folders(spark: SparkSession, args: Namespace) -> None:
    """List the folders a table no longer references. Run only when it has no active writers."""
    for folder in Table(spark, args.table).superseded_folders():
        print(folder)


def _store_path(args: Namespace) -> str:
    return args.store or f"{args.output}/extracts"


def _build_publication(spark: SparkSession, args: Namespace, **filters) -> Publication:
    inputs = Inputs(spark, args.tables)
    return Publication(
        inputs,
        args.run_date,
        args.output,
        args.store,
        settings=args.settings,
        **filters,
    )
