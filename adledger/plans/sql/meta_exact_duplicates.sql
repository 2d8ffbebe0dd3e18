SELECT date, timestamp_pst, campaign_id, campaign_name, adset_id, ad_id, objective, placement, impressions, clicks,
       spend_usd, currency, conversions, conversion_value_usd, count(*) AS copies
FROM meta_ads_daily GROUP BY ALL HAVING count(*) > 1
