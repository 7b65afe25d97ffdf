-- One row per (engine, campaign_id, adgroup_id): the least names among the dimension's rows.
WITH dim AS (
  SELECT DISTINCT account AS account_name, campaign AS campaign_name, adgroup AS adgroup_name,
         CASE WHEN regexp_full_match(campaign_id, '[0-9]+') THEN TRY_CAST(campaign_id AS BIGINT) END AS campaign_id,
         CASE WHEN regexp_full_match(adgroup_id, '[0-9]+') THEN TRY_CAST(adgroup_id AS BIGINT) END AS adgroup_id,
         CASE WHEN regexp_full_match(ad_id, '[0-9]+') THEN TRY_CAST(ad_id AS BIGINT) END AS ad_id,
         CASE export WHEN 'google_ads' THEN 'google' ELSE 'bing' END AS engine
  FROM ad_elements
  WHERE (export = 'google_ads' AND adgroup_status IS DISTINCT FROM 'REMOVED')
     OR (export = 'bing_ads' AND account IS NOT NULL AND campaign IS NOT NULL AND adgroup IS NOT NULL
         AND campaign_id IS NOT NULL AND adgroup_id IS NOT NULL AND ad_id IS NOT NULL AND spend IS NOT NULL)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY engine, campaign_id, adgroup_id
            ORDER BY account_name COLLATE "C" NULLS LAST, campaign_name COLLATE "C" NULLS LAST,
                     adgroup_name COLLATE "C" NULLS LAST) AS rn
  FROM dim WHERE campaign_id IS NOT NULL AND adgroup_id IS NOT NULL
)
SELECT engine, campaign_id, adgroup_id, account_name, campaign_name, adgroup_name FROM ranked WHERE rn = 1
