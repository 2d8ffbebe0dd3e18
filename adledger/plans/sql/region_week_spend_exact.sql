WITH base AS (
  SELECT region AS src, week_start, spend_usd FROM mart_campaign_performance
  WHERE region IN ('National', 'East', 'West')
), targets AS (
  SELECT DISTINCT region FROM dma_region_map
), routed AS (
  SELECT t.region, b.week_start, b.src, b.spend_usd FROM base b JOIN targets t ON b.src = 'National'
  UNION ALL
  SELECT src, week_start, src, spend_usd FROM base WHERE src IN ('East', 'West')
)
SELECT region, week_start, sum(CAST(spend_usd AS DECIMAL(24,6))) AS spend,
       sum(CASE WHEN src = 'National' THEN CAST(spend_usd AS DECIMAL(24,6)) END) AS national
FROM routed GROUP BY region, week_start
