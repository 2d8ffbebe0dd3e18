WITH names AS (
  SELECT campaign_id, date_day, campaign_name_raw FROM stg_meta_ads WHERE campaign_id IS NOT NULL
  UNION ALL SELECT campaign_id, date_day, campaign_name_raw FROM stg_google_ads WHERE campaign_id IS NOT NULL
)
SELECT campaign_id, campaign_name_raw AS campaign_name, date_day AS latest_day FROM names
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY date_day DESC NULLS LAST, campaign_name_raw NULLS LAST) = 1
