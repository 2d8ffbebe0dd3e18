WITH totals AS (
  SELECT campaign_id, sum(CAST(spend_usd AS DECIMAL(24,6))) AS total
  FROM fct_ad_performance_daily WHERE campaign_id IS NOT NULL GROUP BY campaign_id
)
SELECT d.*, coalesce(t.total, 0) AS total,
       CASE WHEN d.budget_usd IS NULL THEN 'NO_BUDGET_ON_RECORD'
            WHEN coalesce(t.total, 0) > CAST(d.budget_usd AS DECIMAL(24,6)) THEN 'OVER_BUDGET'
            ELSE 'WITHIN_BUDGET' END AS budget_status
FROM dim_campaign d LEFT JOIN totals t ON d.campaign_id = t.campaign_id
