-- uses: clickstream_lookback
SELECT * FROM clickstream_lookback
