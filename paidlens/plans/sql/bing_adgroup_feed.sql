-- Bing staging rows: complete lines only, header dropped, Google device labels.
WITH lines AS (
  SELECT DISTINCT * FROM perf_report
  WHERE report = 'bing_adgroup'
    AND day IS NOT NULL AND account IS NOT NULL AND campaign IS NOT NULL AND adgroup IS NOT NULL
    AND campaign_id IS NOT NULL AND adgroup_id IS NOT NULL AND device IS NOT NULL
    AND impressions IS NOT NULL AND clicks IS NOT NULL AND avg_pos IS NOT NULL
    AND conversions IS NOT NULL AND cost IS NOT NULL AND currency IS NOT NULL
    AND impression_share IS NOT NULL AND day <> 'Day'
)
SELECT file_name, line_no, CAST(try_strptime(day, '%Y-%m-%d') AS DATE) AS day,
       account, campaign, adgroup,
       CASE WHEN regexp_full_match(campaign_id, '[0-9]+') THEN TRY_CAST(campaign_id AS BIGINT) END AS campaign_id,
       CASE WHEN regexp_full_match(adgroup_id, '[0-9]+') THEN TRY_CAST(adgroup_id AS BIGINT) END AS adgroup_id,
       CASE device WHEN 'Computer' THEN 'Computers' WHEN 'Tablet' THEN 'Tablets with full browsers'
                   WHEN 'Smartphone' THEN 'Mobile devices with full browsers' ELSE 'Other' END AS device,
       CAST(impressions AS BIGINT) AS impressions, CAST(clicks AS BIGINT) AS clicks,
       TRY_CAST(avg_pos AS DECIMAL(4,1)) AS avg_pos,
       CAST(trunc(TRY_CAST(conversions AS DECIMAL(18,6))) AS DECIMAL(12,2)) AS conversions,
       TRY_CAST(cost AS DECIMAL(18,6)) AS cost, currency, 'bing' AS engine,
       TRY_CAST(impression_share AS DECIMAL(5,4)) AS impression_share
FROM lines
WHERE TRY_CAST(impressions AS BIGINT) > 0
