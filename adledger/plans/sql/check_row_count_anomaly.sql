WITH d AS (
  SELECT date_day, count(*) AS rows FROM fct_ad_performance_daily WHERE date_day IS NOT NULL GROUP BY 1
), t AS (
  SELECT *, avg(rows) OVER (ORDER BY date_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS trailing_mean FROM d
)
SELECT date_day, rows, trailing_mean,
       coalesce(trailing_mean IS NOT NULL AND abs(rows - trailing_mean) > 0.5 * trailing_mean, false) AS anomaly
FROM t
