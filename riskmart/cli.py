"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from riskmart.models.bank import get_audit_records
from riskmart.months import filter_by_months, month_range, shift_months
from riskmart.operators.curves import compute_roll_rates
from riskmart.operators.labels import DEFAULT_RULE, LabelRule
from riskmart.operators.profiling import partition_audit
from riskmart.plans import datamart, monitoring, training
from riskmart.plans.explanation import explain_champion
from riskmart.plans.mart import DataMart
from riskmart.plans.monthly import run_schedule
from riskmart.plans.restatement import restate
from riskmart.plans.scoring import score_months
from riskmart.session import build_session
from riskmart.sources.arrivals import create_file_stream_reader
from riskmart.sources.csv_files import Extracts, read_extracts, stream_extract
from riskmart.sources.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    FINANCIALS,
    ISSUED_SCORES,
    LOANS,
    SOURCES,
    Source,
)
from riskmart.streaming.datamart import (
    join_profiles,
    label_ledger,
    stream_to_bronze,
    track_lookback,
    track_vintages,
)
from riskmart.streaming.models import (
    score_originations,
    track_performance,
    track_score_drift,
)
from riskmart.streaming.sinks import await_streams

Options = argparse.Namespace

_SCORES_TABLE = "issued_scores"
_STREAMS = {
    "labels": (label_ledger, [LOANS]),
    "vintages": (track_vintages, [LOANS]),
    "lookback": (track_lookback, [CLICKSTREAM]),
    "profiles": (join_profiles, [ATTRIBUTES, FINANCIALS]),
    "scores": (score_originations, [LOANS]),
    "score-drift": (track_score_drift, [_SCORES_TABLE]),
    "performance": (track_performance, [LOANS, _SCORES_TABLE]),
}

_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "result": {"choices": ["bronze", *_STREAMS], "help": "what to keep current"},
    "--extracts": {"required": True, "help": "folder with the CSV extracts"},
    "--splittable": {
        "nargs": "+",
        "default": (),
        "choices": [source.name for source in SOURCES],
        "help": "sources that have one line per row, so that many tasks can share a file",
    },
    "--scores": {
        "help": f"folder where issued scores arrive as Parquet files (default: {_SCORES_TABLE} among the extracts)"
    },
    "--start": {**_DATE_ARG_KWARGS, "required": True, "help": "first month to work on"},
    "--end": {**_DATE_ARG_KWARGS, "help": "last month to work on (default: the first)"},
    "--resume": {
        "action": "store_true",
        "help": "skip what an earlier, stopped run has finished",
    },
    "--dpd": {
        "type": int,
        "default": DEFAULT_RULE.dpd,
        "help": "days past due that make a loan bad",
    },
    "--mob": {
        "type": int,
        "default": DEFAULT_RULE.mob,
        "help": "month on book at which it is labelled",
    },
    "--models-from": {
        **_DATE_ARG_KWARGS,
        "default": date.min,
        "help": "first month with training, scoring and monitoring",
    },
    "--received-from": {
        **_DATE_ARG_KWARGS,
        "required": True,
        "help": "rows received from this day on are new",
    },
    "--through": {
        **_DATE_ARG_KWARGS,
        "required": True,
        "help": "last month that the mart has been built for",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running and look for files this often, e.g. '10 minutes'",
    },
}


def _get_months(options: Options) -> list[date]:
    return month_range(options.start, options.end or options.start)


def _get_extracts(options: Options) -> Extracts:
    return Extracts(options.extracts, options.splittable)


def _print_report(report: DataFrame) -> None:
    """Collect a small report (a few rows per month or feature) and print it as JSON lines."""
    for (line,) in report.selectExpr("to_json(struct(*))").collect():
        print(line)


def _ingest(mart: DataMart, options: Options) -> None:
    """Land the CSV extracts in bronze."""
    datamart.ingest(mart, _get_extracts(options), _get_months(options))


def _clean(mart: DataMart, options: Options) -> None:
    """Build silver from bronze."""
    datamart.build_silver(mart, _get_months(options))


def _build_labels(mart: DataMart, options: Options) -> None:
    """Build the label store from silver."""
    datamart.build_labels(
        mart,
        mart.silver[LOANS].read(),
        _get_months(options),
        LabelRule(options.dpd, options.mob),
    )


def _build_features(mart: DataMart, options: Options) -> None:
    """Build the feature store from silver."""
    datamart.build_features(mart, mart.read_silver(), _get_months(options))


def _build_base_features(mart: DataMart, options: Options) -> None:
    """Build the lightly cleaned feature store, which keeps identifiers and outliers."""
    datamart.build_base_features(
        mart, mart.read_silver(), mart.bronze[FINANCIALS].read(), _get_months(options)
    )


def _backfill(mart: DataMart, options: Options) -> None:
    """Build bronze, silver and gold from the extracts."""
    datamart.backfill(
        mart, _get_extracts(options), _get_months(options), resume=options.resume
    )


def _backfill_labels(mart: DataMart, options: Options) -> None:
    """Build only the loan tables and the label store from the ledger extract."""
    datamart.backfill_labels(
        mart,
        _get_extracts(options),
        _get_months(options),
        LabelRule(options.dpd, options.mob),
    )


def _restate(mart: DataMart, options: Options) -> None:
    """Rebuild the months that late rows affect."""
    restate(
        mart,
        read_extracts(mart.spark, _get_extracts(options)),
        options.received_from,
        options.through,
    )


def _audit(mart: DataMart, options: Options) -> None:
    """List the data tables and months that have no rows."""
    tables = {name: table.read() for name, table in mart.data_tables.items()}
    empty_partitions = partition_audit(tables, _get_months(options)).filter(
        "NOT has_rows"
    )
    _print_report(
        empty_partitions.select("snapshot_date", "table_name").orderBy(
            "snapshot_date", "table_name"
        )
    )


def _train(mart: DataMart, options: Options) -> None:
    """Train one month's model and challenge the champion; fails if the data can't support a model."""
    print(training.train_month(mart, options.start.replace(day=1)))


def _retrain(mart: DataMart, options: Options) -> None:
    """Train and challenge month after month, skipping months that can't support a model."""
    for decision in training.retrain(mart, _get_months(options), resume=options.resume):
        print(decision)


def _score(mart: DataMart, options: Options) -> None:
    """Score new loans with their month's champion."""
    score_months(mart, _get_months(options))


def _monitor(mart: DataMart, options: Options) -> None:
    """Store stability, performance and alerts."""
    monitoring.monitor(mart, _get_months(options))


def _list_alerts(mart: DataMart, options: Options) -> None:
    """List the stored alerts."""
    _print_report(
        monitoring.list_alerts(mart, _get_months(options)).orderBy(
            "snapshot_date", "alert_kind"
        )
    )


def _explain(mart: DataMart, options: Options) -> None:
    """Write and list the live model's input importances over the loans since a month."""
    _print_report(explain_champion(mart, options.start).orderBy("driver_rank"))


def _list_score_shifts(mart: DataMart, options: Options) -> None:
    """List how far each input moved a month's mean log-odds since its champion was trained."""
    _print_report(
        monitoring.explain_score_shifts(mart, _get_months(options)).orderBy(
            "snapshot_date", "shift_rank"
        )
    )


def _list_audit_records(mart: DataMart, options: Options) -> None:
    """List the saved audit records of the months' training runs."""
    saved_models = filter_by_months(
        mart.bank.read(), _get_months(options), "train_date"
    )
    _print_report(
        get_audit_records(saved_models).orderBy("model_version", "model_type")
    )


def _list_roll_rates(mart: DataMart, options: Options) -> None:
    """List how loans moved between delinquency bands from each month to the next."""
    months = _get_months(options)
    roll_rates = compute_roll_rates(
        mart.silver[LOANS].read(shift_months(months, [0, 1]))
    )
    _print_report(
        filter_by_months(roll_rates, months).orderBy(
            "snapshot_date", "from_band", "to_band"
        )
    )


def _run(mart: DataMart, options: Options) -> None:
    """Run the whole schedule for a month or a range, then list its alerts."""
    run_schedule(
        mart,
        _get_extracts(options),
        _get_months(options),
        models_from=options.models_from,
        resume=options.resume,
    )
    _list_alerts(mart, options)


def _stream(mart: DataMart, options: Options) -> None:
    """Bring one result up to date with the files that were delivered since the last time."""

    def read_stream(source: Source | str) -> DataFrame:
        if source == _SCORES_TABLE:
            return create_file_stream_reader(mart.spark, ISSUED_SCORES).parquet(
                options.scores or f"{options.extracts}/{_SCORES_TABLE}"
            )
        return stream_extract(mart.spark, options.extracts, source)

    if options.result == "bronze":
        await_streams(
            [
                stream_to_bronze(mart, source, read_stream(source), options.every)
                for source in SOURCES
            ]
        )
    else:
        start_query, sources = _STREAMS[options.result]
        await_streams([start_query(mart, *map(read_stream, sources), options.every)])


_DATE_RANGE_OPTIONS = ("--start", "--end")
_EXTRACT_OPTIONS = ("--extracts", "--splittable")
_JOBS: dict[str, tuple[Callable[[DataMart, Options], None], Sequence[str]]] = {
    "run": (
        _run,
        (*_EXTRACT_OPTIONS, *_DATE_RANGE_OPTIONS, "--models-from", "--resume"),
    ),
    "backfill": (_backfill, (*_EXTRACT_OPTIONS, *_DATE_RANGE_OPTIONS, "--resume")),
    "label-backfill": (
        _backfill_labels,
        (*_EXTRACT_OPTIONS, *_DATE_RANGE_OPTIONS, "--dpd", "--mob"),
    ),
    "restate": (_restate, (*_EXTRACT_OPTIONS, "--received-from", "--through")),
    "ingest": (_ingest, (*_EXTRACT_OPTIONS, *_DATE_RANGE_OPTIONS)),
    "stream": (_stream, ("result", "--extracts", "--scores", "--every")),
    "clean": (_clean, _DATE_RANGE_OPTIONS),
    "labels": (_build_labels, (*_DATE_RANGE_OPTIONS, "--dpd", "--mob")),
    "features": (_build_features, _DATE_RANGE_OPTIONS),
    "base-features": (_build_base_features, _DATE_RANGE_OPTIONS),
    "audit": (_audit, _DATE_RANGE_OPTIONS),
    "train": (_train, ("--start",)),
    "retrain": (_retrain, (*_DATE_RANGE_OPTIONS, "--resume")),
    "score": (_score, _DATE_RANGE_OPTIONS),
    "monitor": (_monitor, _DATE_RANGE_OPTIONS),
    "alerts": (_list_alerts, _DATE_RANGE_OPTIONS),
    "explain": (_explain, ("--start",)),
    "shifts": (_list_score_shifts, _DATE_RANGE_OPTIONS),
    "record": (_list_audit_records, _DATE_RANGE_OPTIONS),
    "roll-rates": (_list_roll_rates, _DATE_RANGE_OPTIONS),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskmart",
        description="Build, train, score and monitor a credit-risk mart.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, flags) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--mart", required=True, help="root folder of the data mart"
        )
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job. Any failure exits the process with an error."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskmart").setLevel(logging.INFO)
    options.job(DataMart(build_session(), options.mart), options)
