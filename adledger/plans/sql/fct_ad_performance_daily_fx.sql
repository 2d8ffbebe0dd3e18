SELECT md5(CAST(date_day AS VARCHAR) || '|' || platform || '|' || CAST(campaign_id AS VARCHAR)) AS ad_performance_sk,
       date_day, platform, campaign_id, impressions, clicks, spend_usd, conversions, conversion_value_usd
FROM (
  SELECT date_day, platform, campaign_id,
         CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
         CAST(sum(CAST(spend_usd AS DECIMAL(24,6))) AS DOUBLE) AS spend_usd,
         sum(conversions) AS conversions,
         CAST(sum(CAST(conversion_value_usd AS DECIMAL(24,6))) AS DOUBLE) AS conversion_value_usd
  FROM convert_currency_daily GROUP BY date_day, platform, campaign_id
  UNION ALL
  SELECT date_day, platform, campaign_id, impressions, clicks, spend_usd, conversions, conversion_value_usd
  FROM stg_google_ads
)
