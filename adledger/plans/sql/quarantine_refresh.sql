WITH kept AS (
  SELECT * FROM stg_campaign_metadata WHERE campaign_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY budget_usd DESC NULLS LAST, brand NULLS LAST, product_line NULLS LAST,
    region NULLS LAST, campaign_start_date NULLS LAST, campaign_end_date NULLS LAST) = 1
)
SELECT f.date_day, f.platform, f.campaign_id, f.spend_usd, k.brand, k.budget_usd,
       CASE WHEN f.date_day IS NULL OR f.campaign_id IS NULL THEN 'missing_key' WHEN k.campaign_id IS NULL THEN 'unknown_campaign'
            WHEN f.spend_usd < 0 THEN 'negative_spend' ELSE 'published' END AS outcome
FROM fct_ad_performance_daily f LEFT JOIN kept k ON f.campaign_id = k.campaign_id
