WITH daily AS (
  SELECT campaign_id, date_day, sum(CAST(spend_usd AS DECIMAL(24,6))) AS spend
  FROM fct_ad_performance_daily WHERE campaign_id IS NOT NULL AND date_day IS NOT NULL GROUP BY ALL
), per_row AS (
  SELECT d.campaign_id, d.campaign_start_date, d.campaign_end_date,
         coalesce(sum(CASE WHEN x.date_day < d.campaign_start_date THEN coalesce(x.spend, 0) END), 0) AS b,
         coalesce(sum(CASE WHEN x.date_day > d.campaign_end_date THEN coalesce(x.spend, 0) END), 0) AS a,
         coalesce(sum(CASE WHEN x.date_day BETWEEN d.campaign_start_date AND d.campaign_end_date THEN coalesce(x.spend, 0) END), 0) AS i,
         count(DISTINCT CASE WHEN x.date_day < d.campaign_start_date OR x.date_day > d.campaign_end_date THEN x.date_day END) AS days_outside
  FROM (SELECT *, row_number() OVER () AS rid FROM dim_campaign) d JOIN daily x ON d.campaign_id = x.campaign_id
  WHERE d.campaign_start_date IS NOT NULL AND d.campaign_end_date IS NOT NULL
  GROUP BY d.rid, d.campaign_id, d.campaign_start_date, d.campaign_end_date
)
SELECT campaign_id, campaign_start_date, campaign_end_date, CAST(b AS DOUBLE) AS spend_before_usd,
       CAST(a AS DOUBLE) AS spend_after_usd, CAST(i AS DOUBLE) AS spend_in_flight_usd, days_outside
FROM per_row WHERE days_outside > 0
