WITH pool AS (
  SELECT campaign_id, date AS date_day, campaign_name AS name FROM meta_ads_daily
  UNION ALL
  SELECT campaign_id, date_day, campaign_name_raw FROM stg_google_ads
), latest AS (
  SELECT campaign_id, max(date_day) AS latest_day FROM pool WHERE campaign_id IS NOT NULL GROUP BY 1
), on_latest AS (
  SELECT DISTINCT p.campaign_id, l.latest_day, p.name FROM pool p
  JOIN latest l ON p.campaign_id = l.campaign_id AND p.date_day IS NOT DISTINCT FROM l.latest_day
)
SELECT campaign_id, latest_day, count(*) AS candidates, min(name) AS chosen_name
FROM on_latest GROUP BY 1, 2 HAVING count(*) >= 2
