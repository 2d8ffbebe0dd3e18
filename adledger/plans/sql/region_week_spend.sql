SELECT region, week_start, CAST(round(spend, 2) AS DOUBLE) AS weekly_spend_usd,
       CAST(coalesce(national, 0) AS DOUBLE) / nullif(CAST(spend AS DOUBLE), 0) AS national_share
FROM region_week_spend_exact
