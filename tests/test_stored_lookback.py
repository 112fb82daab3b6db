"""Tests for reading lookback totals persisted by a stream, using synthetic clickstream data."""

from riskmart.operators import lookback
from riskmart.streaming.datamart import read_current_lookback, get_lookback_table
from tests.test_lookback import make_clickstream, max_partition_size


def test_stored_totals_are_merged_with_bounded_partition_size(
    spark, mart, configure, monkeypatch
):
    for batch_id in range(2):
        get_lookback_table(mart).append_batch(
            lookback.compute_lookback_totals(
                make_clickstream(spark, 4000, "string(id)")
            ),
            batch_id,
        )
    configure("spark.sql.shuffle.partitions", "1")
    monkeypatch.setattr(lookback, "_ROWS_PER_TASK", 1000)
    means = read_current_lookback(mart)
    assert max_partition_size(means) < 1000
    assert means.groupBy("clickstream_months_used").count().collect() == [(2, 12_000)]
