-- uses: sync_summary
-- The summary of the window pairs: wearers and the seven days before 2025-01-01.
SELECT s.* FROM sync_summary s
WHERE s.date BETWEEN DATE '2024-12-25' AND DATE '2024-12-31'
  AND s.user_id IN (SELECT user_id FROM wearers WHERE user_id IS NOT NULL)
