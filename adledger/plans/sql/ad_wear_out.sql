WITH daily AS (
  SELECT ad_id, date_day, sum(coalesce(impressions, 0)) AS i, sum(coalesce(clicks, 0)) AS c, sum(coalesce(CAST(spend_usd AS DECIMAL(24,6)), 0)) AS s
  FROM stg_meta_ads WHERE date_day IS NOT NULL GROUP BY ALL HAVING sum(coalesce(impressions, 0)) > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY date_day) AS f, row_number() OVER (PARTITION BY ad_id ORDER BY date_day DESC) AS l FROM daily
), ads AS (
  SELECT ad_id, count(*) AS active_days, CAST(sum(c) FILTER (f <= 7) AS DOUBLE) / CAST(sum(i) FILTER (f <= 7) AS DOUBLE) AS early_ctr,
         CAST(sum(c) FILTER (l <= 7) AS DOUBLE) / CAST(sum(i) FILTER (l <= 7) AS DOUBLE) AS late_ctr, CAST(sum(s) FILTER (l <= 7) AS DOUBLE) AS late_spend_usd
  FROM ranked GROUP BY ad_id
)
SELECT ad_id, active_days, early_ctr, late_ctr, 100 * (late_ctr - early_ctr) / nullif(early_ctr, 0) AS ctr_change_pct, late_spend_usd
FROM ads WHERE active_days >= 14
