SELECT 'raw' AS layer, 'fx_rates' AS name, (SELECT count(*) FROM fx_rates) AS rows
UNION ALL SELECT 'raw', 'dma_region_map', (SELECT count(*) FROM dma_region_map)
UNION ALL SELECT 'raw', 'meta_ads_daily', (SELECT count(*) FROM meta_ads_daily)
UNION ALL SELECT 'raw', 'google_ads_daily_nested', (SELECT count(*) FROM google_ads_daily)
UNION ALL SELECT 'raw', 'google_ads_daily', (SELECT count(*) FROM google_ads_daily)
UNION ALL SELECT 'raw', 'store_visits', (SELECT count(*) FROM store_visits)
UNION ALL SELECT 'raw', 'campaign_metadata', (SELECT count(*) FROM campaign_metadata)
UNION ALL SELECT 'staging', 'stg_meta_ads', (SELECT count(*) FROM stg_meta_ads)
UNION ALL SELECT 'staging', 'stg_google_ads', (SELECT count(*) FROM stg_google_ads)
UNION ALL SELECT 'staging', 'stg_store_visits', (SELECT count(*) FROM stg_store_visits)
UNION ALL SELECT 'staging', 'stg_campaign_metadata', (SELECT count(*) FROM stg_campaign_metadata)
UNION ALL SELECT 'marts', 'dim_campaign', (SELECT count(*) FROM dim_campaign)
UNION ALL SELECT 'marts', 'fct_ad_performance_daily', (SELECT count(*) FROM fct_ad_performance_daily)
UNION ALL SELECT 'marts', 'fct_store_visits_daily', (SELECT count(*) FROM fct_store_visits_daily)
UNION ALL SELECT 'marts', 'mart_campaign_performance', (SELECT count(*) FROM mart_campaign_performance)
UNION ALL SELECT 'marts', 'q1_blended_cpa_by_brand_month', (SELECT count(*) FROM (SELECT 1 FROM mart_campaign_performance GROUP BY brand, month_start))
UNION ALL SELECT 'marts', 'q2_top10_wow_spend_growth', (SELECT count(*) FROM (WITH weekly AS (
  SELECT campaign_id, campaign_name, week_start, CAST(spend_usd AS DECIMAL(24,6)) AS s, days FROM campaign_week_spend
), weeks AS (
  SELECT week_start FROM weekly WHERE week_start IS NOT NULL GROUP BY week_start HAVING sum(days) >= 7 ORDER BY week_start DESC LIMIT 4
), full_groups AS (
  SELECT *, lag(s) OVER (PARTITION BY campaign_id ORDER BY week_start) AS prev,
            lag(week_start) OVER (PARTITION BY campaign_id ORDER BY week_start) AS prev_week
  FROM weekly WHERE days >= 7
), cands AS (
  SELECT campaign_id, campaign_name, week_start, s, prev AS prev FROM full_groups
  WHERE week_start IN (SELECT week_start FROM weeks)
)
SELECT campaign_id, campaign_name, week_start,
       CAST(round(prev, 2) AS DOUBLE) AS prev_week_spend_usd, CAST(round(s, 2) AS DOUBLE) AS this_week_spend_usd,
       (sign((100.0 * CAST(s - prev AS DOUBLE) / CAST(prev AS DOUBLE))) * floor(abs((100.0 * CAST(s - prev AS DOUBLE) / CAST(prev AS DOUBLE))) * 10.0 + 0.5) / 10.0 + 0.0) AS wow_growth_pct
FROM cands WHERE prev > 0
ORDER BY wow_growth_pct DESC, campaign_id ASC NULLS LAST, week_start ASC
LIMIT 10))
UNION ALL SELECT 'marts', 'q3_spend_vs_store_visits', (SELECT count(*) FROM (WITH visits AS (
  SELECT region, CAST(date_trunc('week', date_day) AS DATE) AS week_start, sum(attributed_visits) AS weekly_visits
  FROM fct_store_visits_daily WHERE region IS NOT NULL GROUP BY ALL
)
SELECT s.region, s.week_start, CAST(round(s.spend, 2) AS DOUBLE) AS weekly_spend_usd,
       CAST(v.weekly_visits AS BIGINT) AS weekly_visits,
       (sign((CAST(s.spend AS DOUBLE) / nullif(CAST(v.weekly_visits AS DOUBLE), 0))) * floor(abs((CAST(s.spend AS DOUBLE) / nullif(CAST(v.weekly_visits AS DOUBLE), 0))) * 100.0 + 0.5) / 100.0 + 0.0) AS spend_per_visit_usd
FROM region_week_spend_exact s JOIN visits v ON s.region = v.region AND s.week_start = v.week_start))
UNION ALL SELECT 'marts', 'q4_budget_overspend_flags', (SELECT count(*) FROM dim_campaign)
