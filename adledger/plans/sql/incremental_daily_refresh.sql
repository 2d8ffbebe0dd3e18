WITH m AS (
  SELECT * FROM meta_ads_daily
  WHERE date IS NOT NULL AND date < DATE '2026-07-03'
    AND CAST(timezone('UTC', timestamp_pst) AS DATE) <= least(date + 3, DATE '2026-07-03')
), g AS (
  SELECT * FROM google_ads_daily
  WHERE date IS NOT NULL AND date < DATE '2026-07-03'
    AND CAST(timezone('UTC', timestamp_utc) AS DATE) <= least(date + 3, DATE '2026-07-03')
), sm AS (
  SELECT m.date AS date_day, 'meta' AS platform, m.campaign_id, m.impressions, m.clicks,
         CAST(round(CAST(m.spend_usd AS DECIMAL(24,6)) * coalesce(CAST(f.usd_per_unit AS DECIMAL(12,6)), CAST(1 AS DECIMAL(12,6))), 2) AS DOUBLE) AS spend_usd,
         coalesce(m.conversions, 0.0) AS conversions, coalesce(m.conversion_value_usd, 0.0) AS conversion_value_usd
  FROM m LEFT JOIN fx_rates f ON f.currency = coalesce(upper(m.currency), 'USD')
), sg AS (
  SELECT date_day, platform, campaign_id, impressions, clicks, spend_usd, conversions, conversion_value_usd FROM (
    SELECT g.date AS date_day, 'google' AS platform, g.campaign.id AS campaign_id,
           g.campaign.name AS campaign_name_raw, g.campaign.advertising_channel_type AS channel_type,
           g.metrics.impressions AS impressions, g.metrics.clicks AS clicks,
           CAST(g.metrics.cost_micros AS DECIMAL(20,0)) * 0.000001 AS spend_exact,
           CAST(round(CAST(g.metrics.cost_micros AS DECIMAL(20,0)) * 0.000001, 2) AS DOUBLE) AS spend_usd,
           g.metrics.conversions AS conversions,
           CAST(round(CAST(g.metrics.conversions_value_micros AS DECIMAL(20,0)) * 0.000001, 2) AS DOUBLE) AS conversion_value_usd
    FROM g
  )
  QUALIFY row_number() OVER (
    PARTITION BY campaign_id, date_day
    ORDER BY impressions DESC NULLS LAST, spend_exact DESC NULLS LAST, campaign_name_raw ASC NULLS LAST,
             channel_type ASC NULLS LAST, clicks ASC NULLS LAST, conversions ASC NULLS LAST,
             conversion_value_usd ASC NULLS LAST) = 1
), fact AS (
  SELECT md5(CAST(date_day AS VARCHAR) || '|' || platform || '|' || CAST(campaign_id AS VARCHAR)) AS ad_performance_sk,
         date_day, platform, campaign_id, impressions, clicks, spend_usd, conversions, conversion_value_usd
  FROM (
    SELECT date_day, platform, campaign_id,
           CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
           CAST(sum(CAST(spend_usd AS DECIMAL(24,6))) AS DOUBLE) AS spend_usd, sum(conversions) AS conversions,
           CAST(sum(CAST(conversion_value_usd AS DECIMAL(24,6))) AS DOUBLE) AS conversion_value_usd
    FROM sm GROUP BY date_day, platform, campaign_id
    UNION ALL SELECT * FROM sg
  )
)

SELECT 'meta_ads_daily' AS "table", (SELECT count(*) FROM meta_ads_daily WHERE CAST(timezone('UTC', timestamp_pst) AS DATE) <= DATE '2026-07-03') AS rows
UNION ALL SELECT 'google_ads_daily', (SELECT count(*) FROM google_ads_daily WHERE CAST(timezone('UTC', timestamp_utc) AS DATE) <= DATE '2026-07-03')
UNION ALL SELECT 'fct_ad_performance_daily', (SELECT count(*) FROM fact)
UNION ALL SELECT 'dim_campaign', (SELECT count(*) FROM campaign_metadata)
UNION ALL SELECT 'mart_campaign_performance', (SELECT count(*) FROM fact f LEFT JOIN campaign_metadata c ON f.campaign_id = c.campaign_id)
