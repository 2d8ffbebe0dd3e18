SELECT region, CAST(date_trunc('week', date_day) AS DATE) AS week_start, attribution_window_days,
       CAST(sum(attributed_visits) AS BIGINT) AS visits, count(*) AS market_days, count(DISTINCT dma_code) AS markets
FROM fct_store_visits_daily WHERE region IS NOT NULL AND date_day IS NOT NULL
GROUP BY ALL
