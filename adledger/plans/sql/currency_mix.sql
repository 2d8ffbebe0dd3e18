SELECT m.currency, coalesce(upper(m.currency), 'USD') AS reported_currency,
       bool_or(f.currency IS NOT NULL) AS matched, count(*) AS rows,
       CAST(sum(CAST(m.spend_usd AS DECIMAL(24,6))) AS DOUBLE) AS spend_local,
       CAST(sum(round(CAST(m.spend_usd AS DECIMAL(24,6)) * coalesce(CAST(f.usd_per_unit AS DECIMAL(12,6)), CAST(1 AS DECIMAL(12,6))), 2)) AS DOUBLE) AS spend_usd
FROM meta_ads_daily m LEFT JOIN fx_rates f ON f.currency = coalesce(upper(m.currency), 'USD')
GROUP BY m.currency
