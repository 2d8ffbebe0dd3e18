SELECT 'meta_ads_daily' AS "table", count(*) AS rows FROM meta_ads_daily
UNION ALL SELECT 'google_ads_daily_nested', count(*) FROM google_ads_daily
UNION ALL SELECT 'google_ads_daily', count(*) FROM google_ads_daily
UNION ALL SELECT 'store_visits', count(*) FROM store_visits
UNION ALL SELECT 'campaign_metadata', count(*) FROM campaign_metadata
