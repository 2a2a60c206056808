-- uses: upsert_daily_metrics
-- After the whole landing table has streamed in, in arrival order, the stored metrics equal the batch upsert.
SELECT * FROM upsert_daily_metrics
