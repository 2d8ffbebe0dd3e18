WITH d AS (
  SELECT DISTINCT dma_code, date FROM store_visits WHERE dma_code IS NOT NULL AND date IS NOT NULL
), g AS (
  SELECT dma_code, date, date - lag(date) OVER (PARTITION BY dma_code ORDER BY date) - 1 AS gap FROM d
)
SELECT dma_code, min(date) AS first_day, max(date) AS last_day, count(*) AS days_present,
       CAST((max(date) - min(date) + 1) - count(*) AS BIGINT) AS missing_days, CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM g GROUP BY dma_code
