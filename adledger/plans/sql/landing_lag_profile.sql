WITH r AS (
  SELECT 'meta' AS platform, CAST(CAST(timezone('UTC', timestamp_pst) AS DATE) - date AS INTEGER) AS lag_days FROM meta_ads_daily WHERE date IS NOT NULL
  UNION ALL
  SELECT 'google', CAST(CAST(timezone('UTC', timestamp_utc) AS DATE) - date AS INTEGER) FROM google_ads_daily WHERE date IS NOT NULL
), c AS (
  SELECT platform, lag_days, count(*) AS rows FROM r GROUP BY 1, 2
)
SELECT platform, lag_days, rows,
       CAST(sum(rows) OVER (PARTITION BY platform ORDER BY lag_days) AS DOUBLE) / sum(rows) OVER (PARTITION BY platform) AS cumulative_share
FROM c
