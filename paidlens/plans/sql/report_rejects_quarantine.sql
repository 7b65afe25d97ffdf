-- Non-banner spend export lines the feeds reject, with the first reason that applies.
WITH lines AS (
  SELECT DISTINCT ON (file_name, line_no) * FROM perf_report
  WHERE report IN ('google_adgroup', 'google_app', 'bing_adgroup')
    AND try_strptime(day, '%Y-%m-%d') IS NOT NULL
),
r AS (
  SELECT file_name, line_no, report,
    CASE
      WHEN report = 'bing_adgroup' AND (day IS NULL OR account IS NULL OR campaign IS NULL OR adgroup IS NULL
           OR campaign_id IS NULL OR adgroup_id IS NULL OR device IS NULL OR impressions IS NULL OR clicks IS NULL
           OR avg_pos IS NULL OR conversions IS NULL OR cost IS NULL OR currency IS NULL OR impression_share IS NULL)
        THEN 'incomplete'
      WHEN NOT coalesce(regexp_full_match(impressions, '[0-9]+') AND regexp_full_match(clicks, '[0-9]+'), false)
        THEN 'bad_number'
      WHEN TRY_CAST(impressions AS BIGINT) = 0 THEN 'inactive'
      WHEN (campaign_id IS NOT NULL AND NOT regexp_full_match(campaign_id, '[0-9]+'))
        OR (adgroup_id IS NOT NULL AND NOT regexp_full_match(adgroup_id, '[0-9]+')) THEN 'bad_id'
    END AS reason
  FROM lines
)
SELECT * FROM r WHERE reason IS NOT NULL
