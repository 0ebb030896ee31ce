"""Command-line interface: ``python -m beatbook <command>``, or ``spark-submit submit.py <command>`` on a cluster."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.analytics.counts import INCIDENT_VIEW
from beatbook.evaluation import recalibration
from beatbook.functions.draws import DEFAULT_SEED
from beatbook.jobs import promotion
from beatbook.jobs.loading import (
    load_with_inferred_schema,
    load_export,
    validate_export,
)
from beatbook.jobs.report import run_report
from beatbook.jobs.scoring import ensure_model, score_reports
from beatbook.jobs.study import Study
from beatbook.jobs.training import run_training
from beatbook.maintenance.current_table import CurrentIncidents
from beatbook.maintenance.summary import ArrestSummary
from beatbook.maintenance.yearly_table import YearPartitionedTable
from beatbook.models.learners import Forest
from beatbook.models.versions import resolve_live_model_path
from beatbook.operators.bounded import create_small_dataframe
from beatbook.plans import named_queries
from beatbook.quality.export_checks import compare_with_table, infer_schema
from beatbook.schema import CHANGE_SCHEMA, PREDICTION_SCHEMA
from beatbook.session import get_spark_session
from beatbook.sources.csv_export import read_numbered_lines
from beatbook.sources.folders import create_file_stream_reader
from beatbook.sources.formats import READERS
from beatbook.sources.model_rows import with_derived_columns
from beatbook.sources.practice import DEFAULT_SIZE, generate_incidents
from beatbook.storage.table import StoredTable
from beatbook.streaming.ingest import ExportIngest
from beatbook.streaming.models import ModelMonitor, ReportScores
from beatbook.streaming.outcomes import ArrestFollowUps, TypeArrestRates
from beatbook.streaming.reports import (
    BlockBursts,
    DailyDistrictCounts,
    WeeklyLocationHotspots,
)

logger = logging.getLogger(__name__)

# Maps each streaming job name to its class and input schema.
STREAMS = {
    "type-rates": (TypeArrestRates, CHANGE_SCHEMA),
    "daily-counts": (DailyDistrictCounts, CHANGE_SCHEMA),
    "weekly-hotspots": (WeeklyLocationHotspots, CHANGE_SCHEMA),
    "bursts": (BlockBursts, CHANGE_SCHEMA),
    "follow-ups": (ArrestFollowUps, CHANGE_SCHEMA),
    "scores": (ReportScores, CHANGE_SCHEMA),
    "monitor": (ModelMonitor, PREDICTION_SCHEMA),
}


def validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate CSV exports, splitting them into accepted and quarantined lines."""
    return validate_export(
        read_numbered_lines(spark, args.source), args.output
    ).counts.orderBy("file_name", "verdict")


def infer(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Infer column types from the values in CSV exports."""
    return infer_schema(read_numbered_lines(spark, args.source)).orderBy("field_no")


def reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reconcile CSV exports with an incident table and save the result for each incident."""
    table = StoredTable(spark, args.table)
    table.replace(
        compare_with_table(
            read_numbered_lines(spark, args.source), spark.read.parquet(args.incidents)
        )
    )
    return (
        table.read()
        .groupBy("status", "changed_fields")
        .count()
        .orderBy("status", "changed_fields")
    )


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV exports into a typed table."""
    loaded_df = load_export(spark, args.source, args.table, args.format)
    logger.info(
        "%d rows with schema\n%s", loaded_df.count(), loaded_df.schema.treeString()
    )
    return loaded_df.select(
        "incident_id", "occurred_at", "primary_type", "district", "label"
    )


def gather(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV files with any schema into one table, matching columns by header and inferring types."""
    return load_with_inferred_schema(spark, args.source, args.table)


def generate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write synthetic incidents to a new Parquet directory."""
    generate_incidents(spark, args.size, seed=args.seed).write.parquet(args.output)
    return spark.read.parquet(args.output)


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the most common incident types and locations, the yearly trend and the arrest rates."""
    return run_report(spark, args.source, args.format, args.keep)


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement on the source records, registered as the incident_reports view."""
    with_derived_columns(
        READERS[args.format](spark, args.source)
    ).createOrReplaceTempView(INCIDENT_VIEW)
    return spark.sql(args.statement)


def train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and compare logistic regression, a random forest and boosted trees."""
    training_run = run_training(
        spark, args.source, args.format, args.stand_in, seed=args.seed
    )
    return training_run.comparison.results.select(
        F.lit(training_run.source_used).alias("source_used"), "*"
    )


def study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run or resume the full study: analytics, three models, feature importances and tuning."""
    return Study(spark, args.source, args.output, args.format).run()


def deploy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a random forest on all valid incidents and save it, unless a model already exists at the path."""
    ensure_model(
        READERS[args.format](spark, args.source),
        args.model,
        Forest(args.trees, args.depth),
    )


def score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score new reports in a change table with a saved model, or with the live version in a versioned directory."""
    return score_reports(
        spark.read.parquet(args.changes),
        resolve_live_model_path(spark, args.model),
        args.table,
    )


def retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train a new model version on the corrected incidents and promote it if it outperforms the live model."""
    incidents_df = READERS[args.format](spark, args.source)
    changes_df = spark.read.parquet(args.changes)
    return promotion.retrain(
        incidents_df, changes_df, args.model, Forest(args.trees, args.depth)
    )


def recalibrate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit and save a calibrator for each model's logged scores, and write the calibrated scores."""
    return recalibration.recalibrate(spark.read.parquet(args.predictions), args.output)


def publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish incidents as a table partitioned by year, or reload a single year."""
    table = YearPartitionedTable(spark, args.table)
    incidents_df = READERS[args.format](spark, args.source)
    if args.year is None:
        table.publish(incidents_df)
    else:
        table.reload_year(incidents_df, args.year)
    return table.describe().orderBy("incident_year")


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch of changes into the current table, initializing it from the source on the first run."""
    table = CurrentIncidents(spark, args.table)
    table.start_from(READERS[args.format](spark, args.source))
    table.merge(spark.read.parquet(args.changes))


def refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply a batch of changes to the stored arrest rates, initializing them from the source on the first run."""
    summary = ArrestSummary(spark, args.output)
    summary.start_from(READERS[args.format](spark, args.source))
    summary.apply(spark.read.parquet(args.changes))
    return summary.read()


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append CSV exports to a table as they arrive in a directory."""
    job = ExportIngest(spark, args.output)
    job.start(args.inbox, args.interval, args.files_per_batch).awaitTermination()
    return job.describe().orderBy("file_name")


def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job on Parquet files as they arrive in a directory."""
    job_class, schema = STREAMS[args.job]
    if (job_class is ReportScores) != bool(args.model):
        raise SystemExit("--model is needed by the scores job, and by no other")
    job = job_class(
        spark,
        args.output,
        *([resolve_live_model_path(spark, args.model)] if args.model else []),
    )
    stream_df = (
        create_file_stream_reader(spark, args.files_per_batch)
        .schema(schema)
        .parquet(args.feed)
    )
    job.start(stream_df, args.interval).awaitTermination()
    return job.result()


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a data directory."""
    result_df = named_queries()[args.name](spark, args.data_dir)
    if not args.save:
        return result_df
    result_df.write.parquet(args.save)
    return spark.read.parquet(args.save)


def queries(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the named queries and their descriptions."""
    descriptions = sorted(
        (name, query_fn.__doc__) for name, query_fn in named_queries().items()
    )
    return create_small_dataframe(spark, descriptions, "name string, purpose string")


_COMMANDS = {
    validate: ("source", "output"),
    infer: ("source",),
    reconcile: ("source", "incidents", "table"),
    load: ("source", "table", "--format"),
    gather: ("source", "table"),
    generate: ("output", "--size", "--seed"),
    report: ("source", "--format", "--keep"),
    sql: ("source", "statement", "--format"),
    train: ("source", "--format", "--stand-in", "--seed"),
    study: ("source", "output", "--format"),
    deploy: ("source", "model", "--format", "--trees", "--depth"),
    score: ("changes", "model", "table"),
    retrain: ("source", "changes", "model", "--format", "--trees", "--depth"),
    recalibrate: ("predictions", "output"),
    publish: ("source", "table", "--format", "--year"),
    merge: ("source", "changes", "table", "--format"),
    refresh: ("source", "changes", "output", "--format"),
    ingest: ("inbox", "output", "--interval", "--files-per-batch"),
    stream: ("job", "feed", "output", "--interval", "--files-per-batch", "--model"),
    query: ("name", "data_dir", "--save"),
    queries: (),
}

_ARGUMENTS = {
    "source": {"help": "a file or folder of incident records"},
    "incidents": {"help": "a Parquet table of incidents"},
    "changes": {"help": "a Parquet table of changes"},
    "predictions": {"help": "a Parquet log of predictions"},
    "inbox": {"help": "the folder to watch for CSV files"},
    "feed": {"help": "the folder to watch for Parquet files"},
    "data_dir": {
        "help": "the folder that holds incidents.parquet and the other tables"
    },
    "table": {"help": "the folder of the stored table"},
    "model": {"help": "the folder of the saved model"},
    "output": {"help": "the folder to write to"},
    "statement": {"help": f"for example 'SELECT count(*) FROM {INCIDENT_VIEW}'"},
    "job": {"choices": STREAMS},
    "name": {
        "choices": named_queries(),
        "metavar": "name",
        "help": "one of those that the queries command lists",
    },
    "--format": {
        "choices": READERS,
        "default": "csv",
        "help": "the source's format (default: %(default)s)",
    },
    "--keep": {
        "help": "also store the records as a table in this folder, for later use with --format table"
    },
    "--stand-in": {
        "help": "a Parquet table to use if the source cannot be read (default: generated data)"
    },
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "the seed of the random draws",
    },
    "--size": {"type": int, "default": DEFAULT_SIZE, "help": "the number of incidents"},
    "--trees": {
        "type": int,
        "default": Forest.trees,
        "help": "the number of trees (default: %(default)s)",
    },
    "--depth": {
        "type": int,
        "default": Forest.depth,
        "help": "the depth of the trees (default: %(default)s)",
    },
    "--year": {"type": int, "help": "replace only this year"},
    "--interval": {
        "help": "keep running with this pause, e.g. '5 minutes' (default: catch up and stop)"
    },
    "--files-per-batch": {
        "type": int,
        "help": "take at most this many new files at a time (default: all)",
    },
    "--model": {"help": "the folder of the saved model"},
    "--save": {"help": "also write the whole result to this new Parquet folder"},
    "--show": {
        "type": int,
        "default": 100,
        "help": "the number of result rows to print (default: %(default)s)",
    },
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments, exiting with a usage message if they are invalid."""
    parser = argparse.ArgumentParser(
        prog="beatbook", description="Analytics and arrest prediction on incidents."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in (*arg_names, "--show"):
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command in the given Spark session and print its result."""
    logger.info("Spark %s on %s", spark.version, spark.sparkContext.master)
    result_df = args.command(spark, args)
    if result_df is not None:
        result_df.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("beatbook").setLevel(logging.INFO)
    with get_spark_session(args.command.__name__) as spark:
        run(spark, args)
