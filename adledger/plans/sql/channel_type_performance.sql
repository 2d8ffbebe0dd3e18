SELECT channel_type, count(*) AS campaign_days, count(DISTINCT campaign_id) AS campaigns,
       CAST(sum(CAST(spend_usd AS DECIMAL(24,6))) AS DOUBLE) AS spend_usd,
       CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks, sum(conversions) AS conversions,
       CAST(sum(clicks) AS DOUBLE) / nullif(CAST(sum(impressions) AS DOUBLE), 0) AS ctr,
       CAST(sum(CAST(spend_usd AS DECIMAL(24,6))) AS DOUBLE) / nullif(sum(conversions), 0) AS cpa_usd
FROM stg_google_ads GROUP BY channel_type
