SELECT 'dim_campaign' AS "table", (SELECT count(*) FROM dim_campaign) AS rows
UNION ALL SELECT 'fct_ad_performance_daily', (SELECT count(*) FROM fct_ad_performance_daily)
UNION ALL SELECT 'fct_store_visits_daily', (SELECT count(*) FROM fct_store_visits_daily)
UNION ALL SELECT 'mart_campaign_performance', (SELECT count(*) FROM mart_campaign_performance)
