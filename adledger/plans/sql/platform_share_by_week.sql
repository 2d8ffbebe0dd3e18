WITH w AS (
  SELECT CAST(date_trunc('week', date_day) AS DATE) AS week_start,
         coalesce(sum(CASE WHEN platform = 'meta' THEN CAST(spend_usd AS DECIMAL(24,6)) END), 0) AS m,
         coalesce(sum(CASE WHEN platform = 'google' THEN CAST(spend_usd AS DECIMAL(24,6)) END), 0) AS g
  FROM fct_ad_performance_daily WHERE date_day IS NOT NULL GROUP BY 1
)
SELECT week_start, CAST(m AS DOUBLE) AS meta_spend_usd, CAST(g AS DOUBLE) AS google_spend_usd,
       CAST(m + g AS DOUBLE) AS total_spend_usd, CAST(m AS DOUBLE) / nullif(CAST(m + g AS DOUBLE), 0) AS meta_share
FROM w
