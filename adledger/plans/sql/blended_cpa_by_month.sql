SELECT month_start, CAST(round(sum(CAST(spend_usd AS DECIMAL(24,6))), 2) AS DOUBLE) AS total_spend_usd,
       CAST(round(sum(CAST(conversions AS DECIMAL(24,6))), 2) AS DOUBLE) AS total_conversions, (sign((CAST(sum(CAST(spend_usd AS DECIMAL(24,6))) AS DOUBLE) / nullif(CAST(sum(CAST(conversions AS DECIMAL(24,6))) AS DOUBLE), 0))) * floor(abs((CAST(sum(CAST(spend_usd AS DECIMAL(24,6))) AS DOUBLE) / nullif(CAST(sum(CAST(conversions AS DECIMAL(24,6))) AS DOUBLE), 0))) * 100.0 + 0.5) / 100.0 + 0.0) AS blended_cpa_usd
FROM mart_campaign_performance GROUP BY month_start
