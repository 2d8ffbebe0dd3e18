WITH c AS (
  SELECT *, count(*) OVER (PARTITION BY campaign_id) AS n FROM campaign_metadata
)
SELECT 'null_campaign_id' AS rule, count(*) FILTER (WHERE campaign_id IS NULL) AS rows FROM c
UNION ALL SELECT 'repeated_campaign_id', count(*) FILTER (WHERE campaign_id IS NOT NULL AND n > 1) FROM c
UNION ALL SELECT 'nonstandard_region', count(*) FILTER (WHERE region IS NULL OR region NOT IN ('National', 'East', 'West')) FROM c
UNION ALL SELECT 'start_after_end', count(*) FILTER (WHERE campaign_start_date > campaign_end_date) FROM c
UNION ALL SELECT 'missing_end_date', count(*) FILTER (WHERE campaign_end_date IS NULL) FROM c
UNION ALL SELECT 'missing_budget', count(*) FILTER (WHERE budget_usd IS NULL) FROM c
UNION ALL SELECT 'zero_budget', count(*) FILTER (WHERE budget_usd = 0) FROM c
