"""Queries that build, store and inspect the bronze, silver and gold layers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskmart.concurrency import map_concurrently, run_concurrently
from riskmart.functions.literals import literal
from riskmart.months import month_range, build_month_spine
from riskmart.operators import profiling
from riskmart.operators.cleaning import (
    clean,
    clean_financials,
    filter_invalid_month_rows,
)
from riskmart.operators.copies import WEIGHT_COLUMN
from riskmart.operators.features import compute_join_coverage
from riskmart.operators.labels import LabelRule
from riskmart.operators.lookback import compute_lookback_means
from riskmart.operators.unions import union_with_table_name, union_by_name
from riskmart.plans import datamart
from riskmart.plans.mart import DataMart
from riskmart.plans.restatement import LateRows, restate_gold
from riskmart.queries.book import ALL_MONTHS, RUN_DATE, LoanBook
from riskmart.scratch import checkpoint
from riskmart.sources.csv_files import read_extracts
from riskmart.sources.local import create_local_dataframe
from riskmart.sources.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    FINANCIALS,
    LOANS,
    SOURCES,
    Source,
)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the four CSV extracts by month and reconcile row counts; rejected rows appear under a null month."""
    book = LoanBook(spark, data_dir)
    mart = book.mart()
    extracts = read_extracts(spark, book.export_extracts())
    datamart.build_bronze(mart, extracts)
    reconciliation_dfs = {
        source.name: union_by_name(
            [mart.bronze[source].read(), filter_invalid_month_rows(extracts[source])]
        )
        for source in SOURCES
    }
    return union_with_table_name(
        reconciliation_dfs, "source_table", profiling.monthly_text_volume
    )


def _materialize_silver(book: LoanBook, source: Source) -> DataFrame:
    mart = book.mart()
    datamart.build_bronze(mart, {source: book.raw(source)})
    datamart.build_silver(mart, sources=[source])
    return mart.silver[source].read()


def silver_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed loan ledger with months on book, missed instalments and days past due."""
    return _materialize_silver(LoanBook(spark, data_dir), LOANS)


def silver_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer attributes with validated ages and an explicit category for unknown occupations."""
    return _materialize_silver(LoanBook(spark, data_dir), ATTRIBUTES)


def silver_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build credit profiles with typed, range-checked numeric values and categories."""
    return _materialize_silver(LoanBook(spark, data_dir), FINANCIALS)


def lenient_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed credit profiles without range checks, for inspecting the outliers set to null in silver."""
    return clean_financials(LoanBook(spark, data_dir).bronze(FINANCIALS), strict=False)


def silver_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clickstream table with its twenty measures cast to integers."""
    return _materialize_silver(LoanBook(spark, data_dir), CLICKSTREAM)


def gold_label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labels indicating whether each loan was 30 or more days past due at month 6 on book."""
    book = LoanBook(spark, data_dir)
    mart = book.mart()
    datamart.build_labels(mart, book.silver(LOANS))
    return mart.labels.read()


def gold_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 76 model-ready columns for each new loan: profile, recent clickstream, ratios and flags."""
    book = LoanBook(spark, data_dir)
    mart = book.mart()
    datamart.build_features(mart, book.all_silver())
    return mart.features.read()


def feature_store_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lightly cleaned 49-column feature store, retaining identifiers, outliers and null clickstream means."""
    book = LoanBook(spark, data_dir)
    mart = book.mart()
    datamart.build_base_features(mart, book.all_silver(), book.bronze(FINANCIALS))
    return mart.base_features.read()


def clickstream_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clickstream means over the preceding three months for each customer and month."""
    return compute_lookback_means(LoanBook(spark, data_dir).silver(CLICKSTREAM))


def label_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loans-only backfill over the reporting period and count each layer's rows and bad labels per month."""
    book = LoanBook(spark, data_dir)
    mart = book.mart()
    datamart.backfill_labels(mart, book.export_extracts([LOANS]), ALL_MONTHS)
    layer_dfs = [
        build_month_spine(spark, ALL_MONTHS),
        mart.bronze[LOANS].read().selectExpr("snapshot_date", "true AS in_bronze"),
        mart.silver[LOANS].read().selectExpr("snapshot_date", "true AS in_silver"),
        mart.labels.read().select("snapshot_date", "label"),
    ]
    return (
        union_by_name(layer_dfs)
        .groupBy("snapshot_date")
        .agg(
            expr("count(in_bronze) AS bronze_rows"),
            expr("count(in_silver) AS silver_rows"),
            expr("count(label) AS label_rows"),
            expr("count_if(label = 1) AS bad_labels"),
            expr("avg(label) AS bad_rate"),
        )
    )


def datamart_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all ten tables over the reporting period and count their rows and customers per month."""
    book = LoanBook(spark, data_dir)
    mart = book.mart()
    datamart.backfill(mart, book.export_extracts(), ALL_MONTHS, resume=True)
    return profiling.table_census(
        {name: table.read() for name, table in mart.data_tables.items()}, ALL_MONTHS
    )


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customer attributes to CSV and read them back; the only change is that empty strings become null."""
    extracts_dir = LoanBook(spark, data_dir).export_extracts([ATTRIBUTES])
    return read_extracts(spark, extracts_dir, [ATTRIBUTES])[ATTRIBUTES]


def month_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label store after overwriting July to December 2023 using month 10 on book instead of 6."""
    book = LoanBook(spark, data_dir)
    mart = book.mart("labels")
    overwrite_months = month_range(date(2023, 7, 1), date(2023, 12, 1))
    datamart.build_labels(mart, book.silver(LOANS), overwrite_months, LabelRule(mob=10))
    return mart.labels.read()


def _snapshot_gold_counts(mart: DataMart, suffix: str) -> DataFrame:
    """Checkpoint monthly counts of labels, features and clickstream rows used, so later writes cannot change them."""
    gold_df = union_by_name(
        [
            mart.labels.read(),
            mart.features.read().select("snapshot_date", "clickstream_months_used"),
        ]
    )
    return checkpoint(
        gold_df.groupBy("snapshot_date").agg(
            expr(f"count(label) AS labels_{suffix}"),
            expr(f"count(clickstream_months_used) AS features_{suffix}"),
            expr(f"sum(clickstream_months_used) AS clicks_used_{suffix}"),
        )
    )


def late_rows_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from rows received before the last run date, restate it with the late rows and report the changes."""
    book = LoanBook(spark, data_dir)
    mart = book.mart()
    is_before_cutoff = f"received_on < {literal(RUN_DATE)}"
    initial_silver = {
        source: clean(source, book.bronze(source).filter(is_before_cutoff))
        for source in SOURCES
    }
    late_rows, _ = run_concurrently(
        spark,
        lambda: LateRows.find(
            {source: book.raw(source) for source in SOURCES}, RUN_DATE
        ),
        lambda: datamart.build_gold(mart, initial_silver),
    )
    before_df = _snapshot_gold_counts(mart, "before")
    restate_gold(mart, book.all_silver(), late_rows, through=date.max)
    after_df = _snapshot_gold_counts(mart, "after")

    impact_df = create_local_dataframe(
        spark,
        [
            (
                month,
                late_rows.rows_in(month),
                month in late_rows.label_months,
                month in late_rows.feature_months,
            )
            for month in ALL_MONTHS
        ],
        {
            "snapshot_date": "date",
            "new_rows": "bigint",
            "labels_rebuilt": "boolean",
            "features_rebuilt": "boolean",
        },
    )
    count_columns = [
        f"{metric}_{suffix}"
        for metric in ("labels", "features", "clicks_used")
        for suffix in ("before", "after")
    ]
    changes_df = impact_df.join(before_df, "snapshot_date", "left").join(
        after_df, "snapshot_date", "left"
    )
    return changes_df.select(*impact_df.columns, *count_columns).fillna(0)


def store_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and customers in a full scan and in single-month, as-of and lookback scans for October 2024."""
    book = LoanBook(spark, data_dir)
    mart = book.mart()
    sources = (LOANS, CLICKSTREAM)
    month = date(2024, 10, 1)
    map_concurrently(
        spark, lambda source: mart.silver[source].replace(book.silver(source)), sources
    )

    def union_scans(source: Source) -> DataFrame:
        table = mart.silver[source]
        scans_by_kind = {
            "month": table.read([month]),
            "all": table.read(),
            "asof": table.read_up_to(month),
            "lookback": table.read_lookback(month, 3),
        }
        return union_with_table_name(
            scans_by_kind,
            "scan_kind",
            lambda df: df.select("snapshot_date", "customer_id"),
        )

    scans_by_table = {
        f"silver_{source.subject}": union_scans(source) for source in sources
    }
    return union_with_table_name(
        scans_by_table,
        "table_name",
        lambda df: profiling.monthly_customers(df, ["scan_kind"]),
    )


def store_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the label store in deterministic order."""
    labels_df = LoanBook(spark, data_dir).labels()
    return profiling.preview(
        labels_df, ["loan_id", "snapshot_date", "customer_id", "label"], 20
    )


def partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the four sources and two gold stores have rows in each month of the reporting period."""
    book = LoanBook(spark, data_dir)
    source_dfs = {source.name: book.bronze(source) for source in SOURCES}
    coverage_df = compute_join_coverage(
        *map(book.silver, (LOANS, ATTRIBUTES, FINANCIALS))
    )
    feature_counts_df = coverage_df.selectExpr(
        "snapshot_date", f"feature_rows AS {WEIGHT_COLUMN}"
    )
    gold_dfs = {
        "gold_label_store": book.labels(),
        "gold_feature_store": feature_counts_df,
    }
    return profiling.partition_audit(source_dfs | gold_dfs, ALL_MONTHS)
