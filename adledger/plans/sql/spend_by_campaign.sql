SELECT campaign_id, campaign_name, CAST(round(sum(CAST(spend_usd AS DECIMAL(24,6))), 2) AS DOUBLE) AS spend_usd,
       count(DISTINCT date_day) AS days
FROM mart_campaign_performance GROUP BY campaign_id, campaign_name
