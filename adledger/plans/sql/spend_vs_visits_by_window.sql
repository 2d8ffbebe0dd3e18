WITH visits AS (
  SELECT region, CAST(date_trunc('week', date_day) AS DATE) AS week_start, attribution_window_days,
         sum(attributed_visits) AS weekly_visits
  FROM fct_store_visits_daily WHERE region IS NOT NULL AND attribution_window_days IS NOT NULL GROUP BY ALL
)
SELECT s.region, s.week_start, v.attribution_window_days, CAST(round(s.spend, 2) AS DOUBLE) AS weekly_spend_usd,
       CAST(v.weekly_visits AS BIGINT) AS weekly_visits,
       (sign((CAST(s.spend AS DOUBLE) / nullif(CAST(v.weekly_visits AS DOUBLE), 0))) * floor(abs((CAST(s.spend AS DOUBLE) / nullif(CAST(v.weekly_visits AS DOUBLE), 0))) * 100.0 + 0.5) / 100.0 + 0.0) AS spend_per_visit_usd
FROM region_week_spend_exact s JOIN visits v ON s.region = v.region AND s.week_start = v.week_start
