SELECT campaign_id, platform, count(*) AS fact_rows, min(date_day) AS first_day, max(date_day) AS last_day,
       CAST(round(sum(CAST(spend_usd AS DECIMAL(24,6))), 2) AS DOUBLE) AS spend_usd
FROM fct_ad_performance_daily f
WHERE NOT EXISTS (SELECT 1 FROM dim_campaign d WHERE d.campaign_id = f.campaign_id)
GROUP BY campaign_id, platform
