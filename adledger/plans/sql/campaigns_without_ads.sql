SELECT campaign_id, count(*) AS metadata_rows, max(budget_usd) AS budget_usd, min(campaign_start_date) AS campaign_start_date
FROM campaign_metadata c
WHERE campaign_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM meta_ads_daily m WHERE m.campaign_id = c.campaign_id)
  AND NOT EXISTS (SELECT 1 FROM google_ads_daily g WHERE g.campaign.id = c.campaign_id)
GROUP BY campaign_id
