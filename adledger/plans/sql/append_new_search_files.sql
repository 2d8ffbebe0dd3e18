SELECT * FROM google_ads_daily
