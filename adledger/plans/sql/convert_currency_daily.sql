WITH typed AS (
  SELECT date AS date_day, 'meta' AS platform, campaign_id, campaign_name AS campaign_name_raw,
         adset_id, ad_id, upper(objective) AS objective, placement, impressions, clicks,
         coalesce(upper(currency), 'USD') AS reported_currency, spend_usd AS spend_local,
         coalesce(conversions, 0.0) AS conversions, coalesce(conversion_value_usd, 0.0) AS conversion_value_usd
  FROM meta_ads_daily
), rates AS (
  SELECT DISTINCT rate_date, currency, usd_per_unit FROM fx_rates_daily
), joined AS (
  SELECT t.*, coalesce(CAST(r.usd_per_unit AS DECIMAL(12,6)), CAST(1 AS DECIMAL(12,6))) AS rate
  FROM typed t ASOF LEFT JOIN rates r ON t.reported_currency = r.currency AND t.date_day >= r.rate_date
)
SELECT date_day, platform, campaign_id, campaign_name_raw, adset_id, ad_id, objective, placement,
       impressions, clicks, reported_currency, spend_local, CAST(rate AS DOUBLE) AS usd_per_unit,
       CAST(round(CAST(spend_local AS DECIMAL(24,6)) * rate, 2) AS DOUBLE) AS spend_usd,
       conversions, conversion_value_usd
FROM joined
