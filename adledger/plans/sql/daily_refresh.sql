SELECT 'meta_ads_daily' AS "table", count(*) AS rows FROM meta_ads_daily
UNION ALL SELECT 'google_ads_daily_nested', count(*) FROM google_ads_daily
UNION ALL SELECT 'google_ads_daily', count(*) FROM google_ads_daily
UNION ALL SELECT 'store_visits', count(*) FROM store_visits
UNION ALL SELECT 'campaign_metadata', count(*) FROM campaign_metadata
UNION ALL
SELECT 'dim_campaign' , (SELECT count(*) FROM dim_campaign)
UNION ALL SELECT 'fct_ad_performance_daily', (SELECT count(*) FROM fct_ad_performance_daily)
UNION ALL SELECT 'fct_store_visits_daily', (SELECT count(*) FROM fct_store_visits_daily)
UNION ALL SELECT 'mart_campaign_performance', (SELECT count(*) FROM mart_campaign_performance)
