WITH visits AS (
  SELECT region, CAST(date_trunc('week', date_day) AS DATE) AS week_start, sum(attributed_visits) AS weekly_visits
  FROM fct_store_visits_daily WHERE region IS NOT NULL GROUP BY ALL
), rows AS (
  SELECT s.region, CAST(s.spend AS DOUBLE) AS x, CASE WHEN s.spend IS NOT NULL THEN CAST(v.weekly_visits AS DOUBLE) END AS y
  FROM region_week_spend_exact s JOIN visits v ON s.region = v.region AND s.week_start = v.week_start
  WHERE v.weekly_visits IS NOT NULL
)
SELECT region, count(*) AS weeks,
       CASE WHEN count(*) < 2 OR stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL
            ELSE covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS pearson_r
FROM rows GROUP BY region
