WITH daily AS (
  SELECT campaign_id, campaign_name, week_start, date_day, sum(CAST(spend_usd AS DECIMAL(24,6))) AS spend
  FROM mart_campaign_performance GROUP BY campaign_id, campaign_name, week_start, date_day
)
SELECT campaign_id, campaign_name, week_start, CAST(sum(spend) AS DOUBLE) AS spend_usd,
       count(date_day) AS days, count(date_day) >= 7 AS "full"
FROM daily GROUP BY campaign_id, campaign_name, week_start
