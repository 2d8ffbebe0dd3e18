SELECT g.campaign.id AS campaign_id, g.date AS date_day, count(*) AS copies,
       count(DISTINCT g.metrics.cost_micros) AS distinct_cost, count(DISTINCT g.metrics.conversions) AS distinct_conversions,
       min(g.metrics.impressions) AS min_impressions, max(g.metrics.impressions) AS max_impressions,
       count(*) - count(DISTINCT (g.date, g.timestamp_utc, g.campaign, g.metrics)) AS exact_copies
FROM google_ads_daily g GROUP BY 1, 2 HAVING count(*) > 1
