-- uses: sync_summary
-- The whole landing table synced at once reports the summary of every synced user-day.
SELECT * FROM sync_summary
