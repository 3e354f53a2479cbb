WITH clues AS (
    SELECT question_id, lowered,
        nullif(list_filter(regexp_split_to_array(lowered, '[\t-\r\x85\pZ]+'),
            lambda word: regexp_full_match(word, '[0-9]{1,18}'))[1]::BIGINT, 0) AS asked_year,
        list_filter(['silver', 'gold', 'platinum'], lambda plan: contains(lowered, plan)) AS plans
    FROM @asked_questions)
SELECT question_id,
    CASE WHEN regexp_matches(lowered, 'upgrade|downgrade') THEN 'movement'
         WHEN contains(lowered, 'city') AND regexp_matches(lowered, 'list|all') THEN 'cities'
         WHEN contains(lowered, 'total revenue') AND asked_year IS NOT NULL THEN 'year_revenue'
         WHEN regexp_matches(lowered, 'highest revenue|max revenue') THEN 'best_year'
         WHEN regexp_matches(lowered, 'top customer|highest contributor') THEN 'top_customer'
         ELSE 'unsupported' END AS rule,
    asked_year,
    CASE WHEN contains(lowered, 'upgrade') THEN 'upgrade'
         WHEN rule = 'movement' THEN 'downgrade' END AS direction,
    CASE WHEN rule = 'movement' AND len(plans) > 1 THEN plans[1] END AS from_plan,
    CASE WHEN rule = 'movement' AND len(plans) > 1 THEN plans[-1] END AS to_plan
FROM clues
