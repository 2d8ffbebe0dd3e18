WITH pool AS (
  SELECT campaign_id, 'meta' AS platform, date AS date_day, campaign_name AS campaign_name_raw FROM meta_ads_daily
  UNION ALL
  SELECT campaign_id, platform, date_day, campaign_name_raw FROM stg_google_ads
), renamed AS (
  SELECT campaign_id FROM pool WHERE campaign_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT campaign_name_raw) >= 2
)
SELECT campaign_id, platform, campaign_name_raw, count(*) AS rows, min(date_day) AS first_day, max(date_day) AS last_day
FROM pool WHERE campaign_id IN (SELECT campaign_id FROM renamed)
GROUP BY campaign_id, platform, campaign_name_raw
