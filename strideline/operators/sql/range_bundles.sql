-- uses: daily_bundle
-- The daily bundles of 2024-01-01 to 2024-12-31.
SELECT * FROM daily_bundle WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
