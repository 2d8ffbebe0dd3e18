SELECT campaign_id, count(DISTINCT date_day) AS days, count(DISTINCT platform) AS platforms, CAST(sum(CAST(spend_usd AS DECIMAL(24,6))) AS DOUBLE) AS spend_usd,
       CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       sum(conversions) AS conversions, CAST(sum(CAST(conversion_value_usd AS DECIMAL(24,6))) AS DOUBLE) AS conversion_value_usd,
       CAST(sum(CAST(spend_usd AS DECIMAL(24,6))) AS DOUBLE) / nullif(sum(conversions), 0) AS cpa_usd,
       CAST(sum(clicks) AS DOUBLE) / nullif(CAST(sum(impressions) AS DOUBLE), 0) AS ctr,
       CAST(sum(CAST(conversion_value_usd AS DECIMAL(24,6))) AS DOUBLE) / nullif(CAST(sum(CAST(spend_usd AS DECIMAL(24,6))) AS DOUBLE), 0) AS roas
FROM fct_ad_performance_daily GROUP BY campaign_id
