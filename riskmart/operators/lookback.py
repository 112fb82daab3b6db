"""Per-customer clickstream aggregates over the lookback window before an application."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from riskmart.months import Months, filter_by_months, shift_months
from riskmart.operators.joins import split_by_possible_match
from riskmart.operators.unions import union_by_name
from riskmart.sources.schemas import CLICK_MEASURES

LOOKBACK_MONTHS = 3

LOOKBACK_KEY = ("customer_id", "target_month")
LOOKBACK_COLUMNS = {
    "customer_id": "string",
    "target_month": "date",
    **dict.fromkeys(CLICK_MEASURES, "double"),
    "clickstream_months_used": "int",
}

# Sums and counts used to derive the means. Unlike means, they can be merged incrementally as new data arrives.
LOOKBACK_TOTALS = {
    **{f"{measure}_sum": f"sum({measure})" for measure in CLICK_MEASURES},
    **{f"{measure}_count": f"count({measure})" for measure in CLICK_MEASURES},
    "row_count": "count(1)",
}

# Aggregation state takes a few hundred bytes per input row, so the task count scales with the row count.
_ROWS_PER_TASK = 100_000
# Sampling fraction for size and skew estimates. It only affects partitioning, never the totals.
_SAMPLED_SHARE = 0.001
_MAX_HOT_CUSTOMERS = 1000


def _repartition_by_row_count(
    rows: DataFrame, row_count: float, *keys: str
) -> DataFrame:
    num_partitions = max(
        int(row_count / _ROWS_PER_TASK) + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return rows.repartition(num_partitions, *keys)


def _estimate_size_and_skew(clicks: DataFrame) -> tuple[float, list[str]]:
    """Estimate the row count and the hot customers, each with at least half of ``_ROWS_PER_TASK`` rows."""
    sample = clicks.select("customer_id").sample(_SAMPLED_SHARE, seed=0)
    sizes = sample.rollup("customer_id").agg(
        (count("*") / _SAMPLED_SHARE).alias("size")
    )
    top_sizes = dict(sizes.orderBy(desc("size")).take(_MAX_HOT_CUSTOMERS + 1))
    return top_sizes.pop(None, 0), [
        customer for customer, size in top_sizes.items() if 2 * size >= _ROWS_PER_TASK
    ]


def compute_lookback_totals(
    clicks: DataFrame,
    months: Months = None,
    length: int = LOOKBACK_MONTHS,
    applications: DataFrame | None = None,
) -> DataFrame:
    """Compute sums and counts of the measures per customer and target month, optionally limited to ``months``.

    A row contributes to the following ``length`` months but never to its own, which prevents leakage of activity
    from during or after an application. Exploding rows to their target months avoids a range join.

    The totals are wider and more numerous than the input rows, so rows are shuffled once, by customer, before being
    exploded and aggregated. Hot customers skip this repartition and are pre-aggregated map-side instead.

    With ``applications``, most non-applicants are pruned before the shuffle and most non-application months after it.
    """
    source_months = None if months is None else shift_months(months, range(-length, 0))
    df = filter_by_months(clicks, source_months).filter("customer_id IS NOT NULL")
    df = df.select("customer_id", "snapshot_date", *CLICK_MEASURES)
    row_count, hot_customers = _estimate_size_and_skew(df)
    target_months = f"array({', '.join(f'add_months(snapshot_date, {offset})' for offset in range(1, length + 1))})"

    def aggregate_totals(subset: DataFrame, predicate: str = "true") -> DataFrame:
        exploded = subset.selectExpr(
            "*", f"explode({target_months}) AS target_month"
        ).filter(predicate)
        totals = [F.expr(f"{expr} AS {name}") for name, expr in LOOKBACK_TOTALS.items()]
        return (
            filter_by_months(exploded, months, "target_month")
            .groupBy(*LOOKBACK_KEY)
            .agg(*totals)
        )

    is_hot = col("customer_id").isin(hot_customers)
    if applications is None:
        non_hot_totals = aggregate_totals(
            _repartition_by_row_count(df.filter(~is_hot), row_count, "customer_id")
        )
    else:
        # Applications are unioned in as marker rows with a null snapshot date, so they contribute to no target month.
        markers = (
            applications.selectExpr("customer_id", "snapshot_date AS applied_in")
            .dropna()
            .distinct()
        )
        candidates, _ = split_by_possible_match(
            df.filter(~is_hot), applications, ["customer_id"]
        )
        repartitioned = _repartition_by_row_count(
            union_by_name([candidates, markers]), row_count, "customer_id"
        )
        annotated = repartitioned.selectExpr(
            "*", "collect_set(applied_in) OVER (PARTITION BY customer_id) AS wanted"
        )
        non_hot_totals = aggregate_totals(
            annotated, "array_contains(wanted, target_month)"
        )
    return (
        non_hot_totals.unionByName(aggregate_totals(df.filter(is_hot)))
        if hot_customers
        else non_hot_totals
    )


def add_totals(totals: DataFrame) -> DataFrame:
    """Merge stored ``compute_lookback_totals`` results, which have at most one row per customer, target month and batch."""
    repartitioned = _repartition_by_row_count(totals, totals.count(), *LOOKBACK_KEY)
    return repartitioned.groupBy(*LOOKBACK_KEY).agg(
        *[F.expr(f"sum({name}) AS {name}") for name in LOOKBACK_TOTALS]
    )


def with_lookback_means(totals: DataFrame) -> DataFrame:
    """Add each measure's mean (null if it has no values) and the number of contributing clickstream rows."""
    means = [
        f"try_divide({measure}_sum, {measure}_count) AS {measure}"
        for measure in CLICK_MEASURES
    ]
    return totals.selectExpr("*", *means, "int(row_count) AS clickstream_months_used")


def compute_lookback_means(
    clicks: DataFrame,
    months: Months = None,
    length: int = LOOKBACK_MONTHS,
    applications: DataFrame | None = None,
) -> DataFrame:
    """Compute the unweighted mean of each measure per customer and target month, ignoring nulls."""
    return with_lookback_means(
        compute_lookback_totals(clicks, months, length, applications)
    ).selectExpr(*LOOKBACK_COLUMNS)
