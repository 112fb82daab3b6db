"""Streaming jobs that incrementally update the data mart tables from raw source streams."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskmart.months import Months
from riskmart.operators.cleaning import (
    clean_attributes,
    clean_clickstream,
    clean_financials,
    clean_loans,
    filter_valid_month_rows,
)
from riskmart.operators.curves import VINTAGE_COLUMNS, compute_vintage_curves
from riskmart.operators.features import (
    APPLICATION_KEY,
    PII_COLUMNS,
    PROFILE_COLUMNS,
    applicant_profiles,
)
from riskmart.operators.labels import DEFAULT_RULE, LabelRule, build_label_store
from riskmart.operators.lookback import (
    LOOKBACK_COLUMNS,
    LOOKBACK_KEY,
    LOOKBACK_TOTALS,
    add_totals,
    compute_lookback_totals,
    with_lookback_means,
)
from riskmart.operators.unions import union_by_name
from riskmart.plans.mart import DataMart
from riskmart.sources.monthly_table import MonthlyTable
from riskmart.sources.schemas import LOANS, Source
from riskmart.streaming.sinks import (
    StreamJob,
    get_incremental_join_inputs,
    upsert_by_key,
)


def get_vintage_table(mart: DataMart) -> MonthlyTable:
    return mart.table(
        "gold/vintage_curves", VINTAGE_COLUMNS, month_column="cohort_month"
    )


def get_lookback_table(mart: DataMart) -> MonthlyTable:
    """Return the table of per-batch partial sums and counts by customer and target month."""
    columns = {name: LOOKBACK_COLUMNS[name] for name in LOOKBACK_KEY} | dict.fromkeys(
        LOOKBACK_TOTALS, "bigint"
    )
    return mart.table("gold/clickstream_lookback", columns, month_column="target_month")


def read_current_lookback(mart: DataMart, months: Months = None) -> DataFrame:
    """Read the lookback means maintained by ``track_lookback`` for the target ``months``, or all by default."""
    return with_lookback_means(
        add_totals(get_lookback_table(mart).read(months))
    ).selectExpr(*LOOKBACK_COLUMNS)


def get_profile_table(mart: DataMart) -> MonthlyTable:
    return mart.table("gold/applicant_profiles", PROFILE_COLUMNS)


def stream_to_bronze(
    mart: DataMart, source: Source, raw_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append raw rows to their bronze month partitions. Skip the shuffle, as a delivery mostly covers one month."""
    job = StreamJob(mart, f"bronze_{source.subject}", every)
    return job.append(
        filter_valid_month_rows(raw_df), mart.bronze[source], regroup=False
    )


def label_ledger(
    mart: DataMart,
    ledger: DataFrame,
    every: str | None = None,
    rule: LabelRule = DEFAULT_RULE,
) -> StreamingQuery:
    """Append cleaned ledger rows to silver and the labels derived from them to the label store."""
    job = StreamJob(mart, "labels", every)
    silver = mart.silver[LOANS]
    append_loans = job.appender(silver)
    append_labels = job.appender(mart.labels)

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        append_loans(batch_df, batch_no)
        cleaned_df = silver.read_numbered(silver.months_of_batch(batch_no)).filter(
            f"batch_no = {batch_no}"
        )
        append_labels(build_label_store(cleaned_df, rule), batch_no)

    return job.start(
        clean_loans(filter_valid_month_rows(ledger)), write_batch, [silver, mart.labels]
    )


def track_vintages(
    mart: DataMart, ledger: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the delinquency curves. The state is two counters per cohort and month on book."""
    curves_df = compute_vintage_curves(clean_loans(filter_valid_month_rows(ledger)))
    job = StreamJob(mart, "vintage_curves", every)
    table = get_vintage_table(mart)
    return job.start(
        curves_df,
        job.upserter(table, upsert_by_key(["cohort_month", "mob"])),
        [table],
        "update",
    )


def track_lookback(
    mart: DataMart, clicks: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update each customer's lookback means. Read them with ``read_current_lookback``.

    Each micro-batch appends only its partial aggregates, which are merged on read and permanently on compaction.
    This keeps old months in files, whereas a state store would retain every customer and month indefinitely.
    """
    job = StreamJob(mart, "clickstream_lookback", every)
    table = get_lookback_table(mart)
    append_totals = job.appender(table, add_totals)
    cleaned_df = clean_clickstream(filter_valid_month_rows(clicks))
    return job.start(
        cleaned_df,
        lambda batch_df, batch_no: append_totals(
            compute_lookback_totals(batch_df), batch_no
        ),
        [table],
    )


def join_profiles(
    mart: DataMart,
    attributes: DataFrame,
    financials: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append each applicant profile once both its attributes and financials have arrived. PII is never stored."""
    job = StreamJob(mart, "applicant_profiles", every)
    table = get_profile_table(mart)
    append_profiles = job.appender(table)

    def join_batch(
        feed_dfs: Mapping[str, DataFrame], _: Sequence[date], batch_no: int
    ) -> None:
        join_inputs = get_incremental_join_inputs(
            feed_dfs["attributes"], feed_dfs["financials"], APPLICATION_KEY, batch_no
        )
        append_profiles(
            union_by_name(applicant_profiles(*sides) for sides in join_inputs), batch_no
        )

    feeds = {
        "attributes": clean_attributes(filter_valid_month_rows(attributes)).drop(
            *PII_COLUMNS
        ),
        "financials": clean_financials(filter_valid_month_rows(financials)),
    }
    return job.gather(feeds, join_batch, [table])
