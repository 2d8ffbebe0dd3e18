WITH f AS (
  SELECT *, lag(spend_usd) OVER (PARTITION BY campaign_id ORDER BY week_start) AS prev,
            lag(week_start) OVER (PARTITION BY campaign_id ORDER BY week_start) AS prev_week
  FROM campaign_week_spend WHERE "full"
)
SELECT campaign_id, campaign_name, week_start, spend_usd, prev AS prev_spend_usd,
       CAST((week_start - prev_week) / 7 AS INTEGER) AS gap_weeks,
       CASE WHEN prev > 0 THEN 100.0 * (spend_usd - prev) / prev END AS growth_pct
FROM f
