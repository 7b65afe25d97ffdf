-- Both LTV models side by side for users who have both.
WITH l AS (SELECT DISTINCT id_user, model, ltr_12m, costs_12m FROM user_ltv)
SELECT a.id_user, a.ltr_12m, b.ltr_12m AS ltr_resp, a.costs_12m, b.costs_12m AS costs_resp,
       CAST(b.ltr_12m - a.ltr_12m AS DECIMAL(21,2)) AS ltr_diff
FROM l a JOIN l b ON a.id_user = b.id_user AND a.model = 'ltv_12m' AND b.model = 'responsive'
