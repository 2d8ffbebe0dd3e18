SELECT 'check_grain_unique' AS "check", CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM (SELECT count(*) AS v FROM (SELECT 1 FROM fct_ad_performance_daily GROUP BY date_day, platform, campaign_id HAVING count(*) > 1))
UNION ALL
SELECT 'check_key_unique_not_null' AS "check", CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM (SELECT count(*) FILTER (WHERE ad_performance_sk IS NULL) + count(*) - count(DISTINCT ad_performance_sk) AS v FROM fct_ad_performance_daily)
UNION ALL
SELECT 'check_dimension_key' AS "check", CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM (SELECT count(*) - count(DISTINCT campaign_id) AS v FROM dim_campaign)
UNION ALL
SELECT 'check_referential' AS "check", CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM (SELECT count(*) AS v FROM fct_ad_performance_daily f WHERE NOT EXISTS (SELECT 1 FROM dim_campaign d WHERE d.campaign_id = f.campaign_id))
UNION ALL
SELECT 'check_deduplicated' AS "check", CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM (SELECT count(*) AS v FROM (SELECT 1 FROM stg_google_ads GROUP BY campaign_id, date_day HAVING count(*) > 1))
UNION ALL
SELECT 'check_non_negative' AS "check", CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM (SELECT count(*) FILTER (WHERE spend_usd < 0) AS v FROM fct_ad_performance_daily)
