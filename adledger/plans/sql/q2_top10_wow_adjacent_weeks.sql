WITH weekly AS (
  SELECT campaign_id, campaign_name, week_start, CAST(spend_usd AS DECIMAL(24,6)) AS s, days FROM campaign_week_spend
), weeks AS (
  SELECT week_start FROM weekly WHERE week_start IS NOT NULL GROUP BY week_start HAVING sum(days) >= 7 ORDER BY week_start DESC LIMIT 4
), full_groups AS (
  SELECT *, lag(s) OVER (PARTITION BY campaign_id ORDER BY week_start) AS prev,
            lag(week_start) OVER (PARTITION BY campaign_id ORDER BY week_start) AS prev_week
  FROM weekly WHERE days >= 7
), cands AS (
  SELECT campaign_id, campaign_name, week_start, s, CASE WHEN week_start - prev_week = 7 THEN prev END AS prev FROM full_groups
  WHERE week_start IN (SELECT week_start FROM weeks)
)
SELECT campaign_id, campaign_name, week_start,
       CAST(round(prev, 2) AS DOUBLE) AS prev_week_spend_usd, CAST(round(s, 2) AS DOUBLE) AS this_week_spend_usd,
       sign(s - prev) * CAST((abs(CAST((s - prev) * 1000000 AS HUGEINT)) * 2000 + CAST(prev * 1000000 AS HUGEINT)) // (2 * CAST(prev * 1000000 AS HUGEINT)) AS DOUBLE) / 10.0 + 0.0 AS wow_growth_pct
FROM cands WHERE prev > 0
ORDER BY wow_growth_pct DESC, campaign_id ASC NULLS LAST, week_start ASC
LIMIT 10
