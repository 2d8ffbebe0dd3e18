WITH s AS (
  SELECT week_start, sum(days) AS summed_days FROM campaign_week_spend WHERE week_start IS NOT NULL GROUP BY 1
), c AS (
  SELECT week_start, count(DISTINCT date_day) AS calendar_days FROM mart_campaign_performance
  WHERE date_day IS NOT NULL GROUP BY 1
), w AS (
  SELECT s.week_start, CAST(s.summed_days AS BIGINT) AS summed_days, CAST(coalesce(c.calendar_days, 0) AS BIGINT) AS calendar_days,
         s.summed_days >= 7 AS complete_summed, coalesce(c.calendar_days, 0) = 7 AS complete_calendar
  FROM s LEFT JOIN c ON s.week_start = c.week_start
)
SELECT *,
  CASE WHEN complete_summed THEN CAST(row_number() OVER (PARTITION BY complete_summed ORDER BY week_start DESC) AS INTEGER) END AS summed_rank,
  CASE WHEN complete_calendar THEN CAST(row_number() OVER (PARTITION BY complete_calendar ORDER BY week_start DESC) AS INTEGER) END AS calendar_rank
FROM w
