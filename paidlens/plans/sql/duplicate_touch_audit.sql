-- Users whose journey holds identical touches (all columns equal, NULLs equal).
WITH g AS (
  SELECT user_id, count(*) AS n FROM journey_touches
  GROUP BY user_id, touch_ts, source, medium, campaign, content, first_paid_touch, even_weights, first_team_touch
)
SELECT user_id, CAST(sum(n) AS BIGINT) AS touches, count(*) AS distinct_touches,
       CAST(sum(n) - count(*) AS BIGINT) AS merged
FROM g GROUP BY user_id HAVING max(n) > 1
