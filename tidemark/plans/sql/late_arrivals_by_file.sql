-- Per change file: rows, rows an hour or more late, and the worst lag.
SELECT file_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE updated_at IS NOT NULL AND epoch_us(commit_ts) - epoch_us(updated_at) >= 3600000000)::BIGINT AS late_rows,
  max((epoch_us(commit_ts) - epoch_us(updated_at)) / 1e6) FILTER (WHERE updated_at IS NOT NULL) AS max_lag_seconds
FROM customer_cdc GROUP BY file_name
