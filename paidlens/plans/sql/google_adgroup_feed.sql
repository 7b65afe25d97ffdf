-- Google ad-group staging rows: dated lines with impressions above 0, one per export line.
WITH lines AS (
  SELECT DISTINCT * FROM perf_report
  WHERE report = 'google_adgroup' AND try_strptime(day, '%Y-%m-%d') IS NOT NULL
)
SELECT file_name, line_no, CAST(strptime(day, '%Y-%m-%d') AS DATE) AS day,
       account, campaign, adgroup,
       CASE WHEN regexp_full_match(campaign_id, '[0-9]+') THEN TRY_CAST(campaign_id AS BIGINT) END AS campaign_id,
       CASE WHEN regexp_full_match(adgroup_id, '[0-9]+') THEN TRY_CAST(adgroup_id AS BIGINT) END AS adgroup_id,
       device, CAST(impressions AS BIGINT) AS impressions, CAST(clicks AS BIGINT) AS clicks,
       TRY_CAST(avg_pos AS DECIMAL(4,1)) AS avg_pos, TRY_CAST(conversions AS DECIMAL(12,2)) AS conversions,
       CAST(CAST(cost AS DECIMAL(20,0)) / 1000000 AS DECIMAL(18,6)) AS cost,
       currency, 'google' AS engine, CAST(NULL AS DECIMAL(5,4)) AS impression_share
FROM lines
WHERE TRY_CAST(impressions AS BIGINT) > 0
