WITH g AS (
  SELECT date, campaign_id, adset_id, ad_id, objective, placement,
         count(DISTINCT (date, timestamp_pst, campaign_id, campaign_name, adset_id, ad_id, objective, placement,
                         impressions, clicks, spend_usd, currency, conversions, conversion_value_usd)) AS versions,
         count(*) AS rows, min(timestamp_pst) AS first_extract, max(timestamp_pst) AS last_extract,
         CAST(sum(CAST(spend_usd AS DECIMAL(24,6))) AS DOUBLE) AS spend_total,
         arg_max_null(spend_usd, (timestamp_pst, spend_usd IS NOT NULL, coalesce(spend_usd, 0))) AS spend_latest
  FROM meta_ads_daily GROUP BY date, campaign_id, adset_id, ad_id, objective, placement
)
SELECT * FROM g WHERE versions >= 2
