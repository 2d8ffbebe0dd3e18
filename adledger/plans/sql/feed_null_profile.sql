SELECT 'meta_ads_daily' AS "table", 'date' AS "column", count(*) AS rows, count(*) - count(date) AS nulls, count(DISTINCT date) AS distinct_values FROM meta_ads_daily
UNION ALL
SELECT 'meta_ads_daily' AS "table", 'timestamp_pst' AS "column", count(*) AS rows, count(*) - count(timestamp_pst) AS nulls, count(DISTINCT timestamp_pst) AS distinct_values FROM meta_ads_daily
UNION ALL
SELECT 'meta_ads_daily' AS "table", 'campaign_id' AS "column", count(*) AS rows, count(*) - count(campaign_id) AS nulls, count(DISTINCT campaign_id) AS distinct_values FROM meta_ads_daily
UNION ALL
SELECT 'meta_ads_daily' AS "table", 'campaign_name' AS "column", count(*) AS rows, count(*) - count(campaign_name) AS nulls, count(DISTINCT campaign_name) AS distinct_values FROM meta_ads_daily
UNION ALL
SELECT 'meta_ads_daily' AS "table", 'adset_id' AS "column", count(*) AS rows, count(*) - count(adset_id) AS nulls, count(DISTINCT adset_id) AS distinct_values FROM meta_ads_daily
UNION ALL
SELECT 'meta_ads_daily' AS "table", 'ad_id' AS "column", count(*) AS rows, count(*) - count(ad_id) AS nulls, count(DISTINCT ad_id) AS distinct_values FROM meta_ads_daily
UNION ALL
SELECT 'meta_ads_daily' AS "table", 'objective' AS "column", count(*) AS rows, count(*) - count(objective) AS nulls, count(DISTINCT objective) AS distinct_values FROM meta_ads_daily
UNION ALL
SELECT 'meta_ads_daily' AS "table", 'placement' AS "column", count(*) AS rows, count(*) - count(placement) AS nulls, count(DISTINCT placement) AS distinct_values FROM meta_ads_daily
UNION ALL
SELECT 'meta_ads_daily' AS "table", 'impressions' AS "column", count(*) AS rows, count(*) - count(impressions) AS nulls, count(DISTINCT impressions) AS distinct_values FROM meta_ads_daily
UNION ALL
SELECT 'meta_ads_daily' AS "table", 'clicks' AS "column", count(*) AS rows, count(*) - count(clicks) AS nulls, count(DISTINCT clicks) AS distinct_values FROM meta_ads_daily
UNION ALL
SELECT 'meta_ads_daily' AS "table", 'spend_usd' AS "column", count(*) AS rows, count(*) - count(spend_usd) AS nulls, count(DISTINCT spend_usd) AS distinct_values FROM meta_ads_daily
UNION ALL
SELECT 'meta_ads_daily' AS "table", 'currency' AS "column", count(*) AS rows, count(*) - count(currency) AS nulls, count(DISTINCT currency) AS distinct_values FROM meta_ads_daily
UNION ALL
SELECT 'meta_ads_daily' AS "table", 'conversions' AS "column", count(*) AS rows, count(*) - count(conversions) AS nulls, count(DISTINCT conversions) AS distinct_values FROM meta_ads_daily
UNION ALL
SELECT 'meta_ads_daily' AS "table", 'conversion_value_usd' AS "column", count(*) AS rows, count(*) - count(conversion_value_usd) AS nulls, count(DISTINCT conversion_value_usd) AS distinct_values FROM meta_ads_daily
UNION ALL
SELECT 'google_ads_daily' AS "table", 'date' AS "column", count(*) AS rows, count(*) - count(date) AS nulls, count(DISTINCT date) AS distinct_values FROM google_ads_daily
UNION ALL
SELECT 'google_ads_daily' AS "table", 'timestamp_utc' AS "column", count(*) AS rows, count(*) - count(timestamp_utc) AS nulls, count(DISTINCT timestamp_utc) AS distinct_values FROM google_ads_daily
UNION ALL
SELECT 'google_ads_daily' AS "table", 'campaign' AS "column", count(*) AS rows, count(*) - count(campaign) AS nulls, count(DISTINCT campaign) AS distinct_values FROM google_ads_daily
UNION ALL
SELECT 'google_ads_daily' AS "table", 'metrics' AS "column", count(*) AS rows, count(*) - count(metrics) AS nulls, count(DISTINCT metrics) AS distinct_values FROM google_ads_daily
UNION ALL
SELECT 'google_ads_daily' AS "table", 'campaign.id' AS "column", count(*) AS rows, count(*) - count(campaign.id) AS nulls, count(DISTINCT campaign.id) AS distinct_values FROM google_ads_daily
UNION ALL
SELECT 'google_ads_daily' AS "table", 'campaign.name' AS "column", count(*) AS rows, count(*) - count(campaign.name) AS nulls, count(DISTINCT campaign.name) AS distinct_values FROM google_ads_daily
UNION ALL
SELECT 'google_ads_daily' AS "table", 'campaign.advertising_channel_type' AS "column", count(*) AS rows, count(*) - count(campaign.advertising_channel_type) AS nulls, count(DISTINCT campaign.advertising_channel_type) AS distinct_values FROM google_ads_daily
UNION ALL
SELECT 'google_ads_daily' AS "table", 'metrics.impressions' AS "column", count(*) AS rows, count(*) - count(metrics.impressions) AS nulls, count(DISTINCT metrics.impressions) AS distinct_values FROM google_ads_daily
UNION ALL
SELECT 'google_ads_daily' AS "table", 'metrics.clicks' AS "column", count(*) AS rows, count(*) - count(metrics.clicks) AS nulls, count(DISTINCT metrics.clicks) AS distinct_values FROM google_ads_daily
UNION ALL
SELECT 'google_ads_daily' AS "table", 'metrics.cost_micros' AS "column", count(*) AS rows, count(*) - count(metrics.cost_micros) AS nulls, count(DISTINCT metrics.cost_micros) AS distinct_values FROM google_ads_daily
UNION ALL
SELECT 'google_ads_daily' AS "table", 'metrics.conversions' AS "column", count(*) AS rows, count(*) - count(metrics.conversions) AS nulls, count(DISTINCT metrics.conversions) AS distinct_values FROM google_ads_daily
UNION ALL
SELECT 'google_ads_daily' AS "table", 'metrics.conversions_value_micros' AS "column", count(*) AS rows, count(*) - count(metrics.conversions_value_micros) AS nulls, count(DISTINCT metrics.conversions_value_micros) AS distinct_values FROM google_ads_daily
UNION ALL
SELECT 'store_visits' AS "table", 'date' AS "column", count(*) AS rows, count(*) - count(date) AS nulls, count(DISTINCT date) AS distinct_values FROM store_visits
UNION ALL
SELECT 'store_visits' AS "table", 'dma_code' AS "column", count(*) AS rows, count(*) - count(dma_code) AS nulls, count(DISTINCT dma_code) AS distinct_values FROM store_visits
UNION ALL
SELECT 'store_visits' AS "table", 'dma_name' AS "column", count(*) AS rows, count(*) - count(dma_name) AS nulls, count(DISTINCT dma_name) AS distinct_values FROM store_visits
UNION ALL
SELECT 'store_visits' AS "table", 'attributed_visits' AS "column", count(*) AS rows, count(*) - count(attributed_visits) AS nulls, count(DISTINCT attributed_visits) AS distinct_values FROM store_visits
UNION ALL
SELECT 'store_visits' AS "table", 'attribution_window_days' AS "column", count(*) AS rows, count(*) - count(attribution_window_days) AS nulls, count(DISTINCT attribution_window_days) AS distinct_values FROM store_visits
UNION ALL
SELECT 'campaign_metadata' AS "table", 'campaign_id' AS "column", count(*) AS rows, count(*) - count(campaign_id) AS nulls, count(DISTINCT campaign_id) AS distinct_values FROM campaign_metadata
UNION ALL
SELECT 'campaign_metadata' AS "table", 'brand' AS "column", count(*) AS rows, count(*) - count(brand) AS nulls, count(DISTINCT brand) AS distinct_values FROM campaign_metadata
UNION ALL
SELECT 'campaign_metadata' AS "table", 'product_line' AS "column", count(*) AS rows, count(*) - count(product_line) AS nulls, count(DISTINCT product_line) AS distinct_values FROM campaign_metadata
UNION ALL
SELECT 'campaign_metadata' AS "table", 'region' AS "column", count(*) AS rows, count(*) - count(region) AS nulls, count(DISTINCT region) AS distinct_values FROM campaign_metadata
UNION ALL
SELECT 'campaign_metadata' AS "table", 'campaign_start_date' AS "column", count(*) AS rows, count(*) - count(campaign_start_date) AS nulls, count(DISTINCT campaign_start_date) AS distinct_values FROM campaign_metadata
UNION ALL
SELECT 'campaign_metadata' AS "table", 'campaign_end_date' AS "column", count(*) AS rows, count(*) - count(campaign_end_date) AS nulls, count(DISTINCT campaign_end_date) AS distinct_values FROM campaign_metadata
UNION ALL
SELECT 'campaign_metadata' AS "table", 'budget_usd' AS "column", count(*) AS rows, count(*) - count(budget_usd) AS nulls, count(DISTINCT budget_usd) AS distinct_values FROM campaign_metadata
