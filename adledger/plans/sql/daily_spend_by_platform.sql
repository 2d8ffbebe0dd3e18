SELECT date_day, platform, count(DISTINCT campaign_id) AS campaigns,
       CAST(sum(CAST(spend_usd AS DECIMAL(24,6))) AS DOUBLE) AS spend_usd,
       CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks, sum(conversions) AS conversions
FROM fct_ad_performance_daily GROUP BY date_day, platform
