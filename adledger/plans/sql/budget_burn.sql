WITH daily AS (
  SELECT campaign_id, date_day, sum(CAST(spend_usd AS DECIMAL(24,6))) AS spend
  FROM fct_ad_performance_daily WHERE campaign_id IS NOT NULL GROUP BY campaign_id, date_day
), totals AS (
  SELECT campaign_id, sum(spend) AS total, count(date_day) AS active_days FROM daily GROUP BY campaign_id
), running AS (
  SELECT campaign_id, date_day,
         sum(coalesce(spend, 0)) OVER (PARTITION BY campaign_id ORDER BY date_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM daily WHERE date_day IS NOT NULL
), d AS (
  SELECT campaign_id, budget_usd FROM dim_campaign WHERE campaign_id IS NOT NULL AND budget_usd > 0
)
SELECT d.campaign_id, d.budget_usd, coalesce(t.active_days, 0) AS active_days,
       CAST(coalesce(t.total, 0) AS DOUBLE) AS total_spend_usd,
       100.0 * CAST(coalesce(t.total, 0) AS DOUBLE) / d.budget_usd AS pct_of_budget,
       (SELECT min(r.date_day) FROM running r WHERE r.campaign_id = d.campaign_id AND r.cum > CAST(d.budget_usd AS DECIMAL(24,6))) AS first_over_day
FROM d LEFT JOIN totals t ON d.campaign_id = t.campaign_id
