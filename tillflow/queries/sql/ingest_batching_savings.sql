WITH windows AS (
  SELECT floor(epoch(arrived_at) / wait_seconds)::BIGINT * wait_seconds AS start, wait_seconds, batch_size,
         count(DISTINCT sequence_number) AS records
  FROM stream_records, (VALUES (1, 100), (10, 500), (60, 500), (60, 10000)) AS settings (wait_seconds, batch_size)
  GROUP BY 1, 2, 3
), days AS (
  SELECT DATE '1970-01-01' + floor(start / 86400)::INTEGER AS arrival_date, wait_seconds, batch_size,
         sum(records)::BIGINT AS records, sum(ceil(records / batch_size))::BIGINT AS batches,
         least(max(records), batch_size) AS largest_batch
  FROM windows GROUP BY 1, 2, 3
)
SELECT *, records / batches AS records_per_batch FROM days
