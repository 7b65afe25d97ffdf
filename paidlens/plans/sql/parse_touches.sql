-- Paid-search touches with engine and IDs; identical rows merge.
WITH t AS (
  SELECT *, regexp_extract(campaign, '[0-9]*___[0-9]*') AS pair
  FROM journey_touches WHERE medium = 'cpc' AND first_paid_touch IS NOT NULL
),
p AS (
  SELECT *, CASE WHEN campaign IS NULL OR NOT regexp_matches(campaign, '[0-9]*___[0-9]*') OR pair = '___'
                 THEN NULL ELSE pair END AS run
  FROM t
)
SELECT DISTINCT user_id, source, content,
  CASE WHEN source ILIKE '%google%' THEN 'google' WHEN source ILIKE '%bing%' THEN 'bing'
       WHEN source ILIKE '%quora%' THEN 'quora' WHEN source ILIKE '%uac%' THEN 'google' ELSE source END AS engine,
  CASE WHEN campaign ILIKE '%quora%' THEN NULL
       WHEN source ILIKE '%uac%' THEN CASE WHEN regexp_full_match(campaign, '[0-9]+') THEN TRY_CAST(campaign AS BIGINT) END
       WHEN run IS NOT NULL THEN CASE WHEN regexp_full_match(split_part(run, '___', 1), '[0-9]+')
                                      THEN TRY_CAST(split_part(run, '___', 1) AS BIGINT) END
  END AS campaign_id,
  CASE WHEN campaign ILIKE '%quora%' THEN NULL
       WHEN run IS NOT NULL THEN CASE WHEN regexp_full_match(split_part(run, '___', 2), '[0-9]+')
                                      THEN TRY_CAST(split_part(run, '___', 2) AS BIGINT) END
  END AS adgroup_id,
  first_paid_touch, even_weights, first_team_touch
FROM p
