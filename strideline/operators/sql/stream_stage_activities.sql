-- uses: stage_activities
-- Streaming in fetch-time order stages the same activities as staging the whole table at once.
SELECT * FROM stage_activities
