WITH flights AS (
  SELECT DISTINCT campaign_id, region, campaign_start_date AS s, campaign_end_date AS e FROM stg_campaign_metadata
  WHERE campaign_id IS NOT NULL AND region IN ('East', 'West') AND campaign_start_date <= campaign_end_date
), ratios AS (
  SELECT f.campaign_id, f.region, f.s, f.e, v.region = f.region AS own,
         avg(v.attributed_visits) FILTER (v.date_day BETWEEN f.s AND f.e)
           / nullif(avg(v.attributed_visits) FILTER (v.date_day < f.s AND v.date_day >= f.s - CAST(f.e - f.s + 1 AS INTEGER)), 0) AS ratio
  FROM flights f JOIN fct_store_visits_daily v ON v.region IN ('East', 'West') GROUP BY ALL
), spend AS (
  SELECT f.campaign_id, f.region, f.s, f.e, CAST(sum(CAST(a.spend_usd AS DECIMAL(24,6))) AS DOUBLE) AS spend
  FROM flights f JOIN fct_ad_performance_daily a ON a.campaign_id = f.campaign_id AND a.date_day BETWEEN f.s AND f.e GROUP BY ALL
)
SELECT f.campaign_id, f.region, f.s AS campaign_start_date, f.e AS campaign_end_date, o.ratio AS own_ratio, t.ratio AS other_ratio,
       100 * (o.ratio / nullif(t.ratio, 0) - 1) AS lift_pct, coalesce(p.spend, 0) AS spend_usd
FROM flights f
LEFT JOIN ratios o ON o.campaign_id = f.campaign_id AND o.region = f.region AND o.s = f.s AND o.e = f.e AND o.own
LEFT JOIN ratios t ON t.campaign_id = f.campaign_id AND t.region = f.region AND t.s = f.s AND t.e = f.e AND NOT t.own
LEFT JOIN spend p ON p.campaign_id = f.campaign_id AND p.region = f.region AND p.s = f.s AND p.e = f.e
