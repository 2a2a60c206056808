-- uses: stage_activities
-- Pairs of activities of one user that share time; the first starts earlier, or has the smaller id.
WITH timed AS (
    SELECT user_id, activity_id AS id, epoch(start_time)::BIGINT AS b, duration_seconds::BIGINT AS d
    FROM stage_activities WHERE activity_id IS NOT NULL AND start_time IS NOT NULL AND duration_seconds > 0
)
SELECT x.user_id, x.id AS first_activity_id, y.id AS second_activity_id,
       least(x.b + x.d, y.b + y.d) - y.b AS overlap_seconds,
       (least(x.b + x.d, y.b + y.d) - y.b)::DOUBLE / least(x.d, y.d) AS overlap_share
FROM timed x JOIN timed y ON x.user_id = y.user_id AND (x.b, x.id) < (y.b, y.id) AND y.b < x.b + x.d
