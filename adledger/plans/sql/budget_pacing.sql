WITH a AS (
  SELECT max(date_day) AS as_of FROM fct_ad_performance_daily
), d AS (
  SELECT * FROM dim_campaign
  WHERE campaign_id IS NOT NULL AND budget_usd > 0 AND campaign_start_date <= campaign_end_date
), daily AS (
  SELECT campaign_id, date_day, sum(CAST(spend_usd AS DECIMAL(24,6))) AS spend
  FROM fct_ad_performance_daily, a WHERE campaign_id IS NOT NULL AND date_day <= a.as_of
  GROUP BY campaign_id, date_day
), s AS (
  SELECT d.campaign_id, d.budget_usd, d.campaign_start_date, d.campaign_end_date,
         coalesce((SELECT sum(x.spend) FROM daily x WHERE x.campaign_id = d.campaign_id
                   AND x.date_day BETWEEN d.campaign_start_date AND d.campaign_end_date), 0) AS spend,
         (d.campaign_end_date - d.campaign_start_date + 1) AS flight_days,
         greatest(0, least((SELECT as_of FROM a) - d.campaign_start_date + 1, d.campaign_end_date - d.campaign_start_date + 1)) AS elapsed
  FROM d
)
SELECT campaign_id, budget_usd, campaign_start_date, campaign_end_date, (SELECT as_of FROM a) AS as_of_day,
       CAST(elapsed AS DOUBLE) / flight_days AS elapsed_share,
       CAST(round(spend, 2) AS DOUBLE) AS spend_to_date_usd,
       (sign(budget_usd * CAST(elapsed AS DOUBLE) / flight_days) * floor(abs(budget_usd * CAST(elapsed AS DOUBLE) / flight_days) * 100.0 + 0.5) / 100.0 + 0.0) AS expected_spend_usd,
       CAST(spend AS DOUBLE) / nullif(budget_usd * CAST(elapsed AS DOUBLE) / flight_days, 0) AS pacing_index,
       CASE WHEN elapsed = 0 THEN 'NOT_STARTED'
            WHEN CAST(spend AS DOUBLE) / nullif(budget_usd * CAST(elapsed AS DOUBLE) / flight_days, 0) > 1.1 THEN 'AHEAD'
            WHEN CAST(spend AS DOUBLE) / nullif(budget_usd * CAST(elapsed AS DOUBLE) / flight_days, 0) < 0.9 THEN 'BEHIND'
            ELSE 'ON_PACE' END AS pacing_status
FROM s
