-- Daily totals per engine over the spend fact (restated keys counted once, from the latest pull).
WITH lines AS (SELECT DISTINCT * FROM perf_report),
g AS (
  SELECT pulled_at, CAST(strptime(day, '%Y-%m-%d') AS DATE) AS day, account,
         CASE WHEN regexp_full_match(campaign_id, '[0-9]+') THEN TRY_CAST(campaign_id AS BIGINT) END AS campaign_id,
         CASE WHEN report = 'google_app' THEN CAST(0 AS BIGINT)
              WHEN regexp_full_match(adgroup_id, '[0-9]+') THEN TRY_CAST(adgroup_id AS BIGINT) END AS adgroup_id,
         device, CAST(impressions AS BIGINT) AS impressions, CAST(clicks AS BIGINT) AS clicks,
         TRY_CAST(conversions AS DECIMAL(12,2)) AS conversions,
         CAST(CAST(cost AS DECIMAL(20,0)) / 1000000 AS DECIMAL(18,6)) AS cost, currency, 'google' AS engine
  FROM lines
  WHERE report IN ('google_adgroup', 'google_app') AND try_strptime(day, '%Y-%m-%d') IS NOT NULL
    AND TRY_CAST(impressions AS BIGINT) > 0
),
b AS (
  SELECT pulled_at, CAST(try_strptime(day, '%Y-%m-%d') AS DATE) AS day, account,
         CASE WHEN regexp_full_match(campaign_id, '[0-9]+') THEN TRY_CAST(campaign_id AS BIGINT) END AS campaign_id,
         CASE WHEN regexp_full_match(adgroup_id, '[0-9]+') THEN TRY_CAST(adgroup_id AS BIGINT) END AS adgroup_id,
         CASE device WHEN 'Computer' THEN 'Computers' WHEN 'Tablet' THEN 'Tablets with full browsers'
                     WHEN 'Smartphone' THEN 'Mobile devices with full browsers' ELSE 'Other' END AS device,
         CAST(impressions AS BIGINT) AS impressions, CAST(clicks AS BIGINT) AS clicks,
         CAST(trunc(TRY_CAST(conversions AS DECIMAL(18,6))) AS DECIMAL(12,2)) AS conversions,
         TRY_CAST(cost AS DECIMAL(18,6)) AS cost, currency, 'bing' AS engine
  FROM lines
  WHERE report = 'bing_adgroup'
    AND day IS NOT NULL AND account IS NOT NULL AND campaign IS NOT NULL AND adgroup IS NOT NULL
    AND campaign_id IS NOT NULL AND adgroup_id IS NOT NULL AND device IS NOT NULL
    AND impressions IS NOT NULL AND clicks IS NOT NULL AND avg_pos IS NOT NULL
    AND conversions IS NOT NULL AND cost IS NOT NULL AND currency IS NOT NULL
    AND impression_share IS NOT NULL AND day <> 'Day' AND TRY_CAST(impressions AS BIGINT) > 0
),
staged AS (
  SELECT * FROM (SELECT * FROM g UNION ALL SELECT * FROM b)
  WHERE account IS NULL OR lower(account) NOT LIKE '%mcc%'
),
fact AS (
  SELECT *, CASE WHEN currency = 'USD' THEN cost * (SELECT rate FROM fx_rates WHERE from_currency_id = 3)
                 ELSE cost END AS cost_gbp
  FROM staged
  QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY engine, day, campaign_id, adgroup_id, device)
)
SELECT day, engine, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(conversions) AS DECIMAL(22,2)) AS conversions, CAST(sum(cost_gbp) AS DECIMAL(38,12)) AS cost_gbp
FROM fact GROUP BY day, engine
