-- uses: outcome_counts_by_day
-- Running counts after the whole landing table has streamed in equal the batch counts.
SELECT * FROM outcome_counts_by_day
