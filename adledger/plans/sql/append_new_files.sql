SELECT * FROM meta_ads_daily
