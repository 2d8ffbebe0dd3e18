WITH s AS (
  SELECT CAST(date_trunc('month', date_day) AS DATE) AS month_start, campaign_id, sum(CAST(spend_usd AS DECIMAL(24,6))) AS spend
  FROM fct_ad_performance_daily WHERE date_day IS NOT NULL AND campaign_id IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY spend DESC, campaign_id ASC) AS rank FROM s WHERE spend IS NOT NULL
)
SELECT month_start, CAST(rank AS INTEGER) AS rank, campaign_id, CAST(round(spend, 2) AS DOUBLE) AS spend_usd FROM r WHERE rank <= 5
