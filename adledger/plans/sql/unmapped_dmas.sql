SELECT dma_code, count(*) AS rows, CAST(sum(attributed_visits) AS BIGINT) AS visits, count(DISTINCT dma_name) AS names,
       min(date) AS first_day, max(date) AS last_day
FROM store_visits v WHERE NOT EXISTS (SELECT 1 FROM dma_region_map m WHERE m.dma_code = v.dma_code)
GROUP BY dma_code
