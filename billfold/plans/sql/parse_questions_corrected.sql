WITH clues AS (
    SELECT question_id, lowered,
        TRY_CAST(regexp_extract(lowered, '\b[0-9]{4}\b') AS INT) AS asked_year,
        list_sort(list_transform(
            list_filter(['silver', 'gold', 'platinum'], lambda plan: contains(lowered, plan)),
            lambda plan: {
                'place': instr(lowered, plan),
                'plan': plan,
                'after_from': regexp_matches(lowered[:instr(lowered, plan) - 1], 'from[ \t-\r]+$')
            })) AS plans,
        plans[2].after_from AND NOT plans[1].after_from AS backwards
    FROM @asked_questions)
SELECT question_id,
    CASE WHEN regexp_matches(lowered, 'upgrade|downgrade') THEN 'movement'
         WHEN regexp_matches(lowered, 'city|cities') AND regexp_matches(lowered, 'list|all')
             THEN 'cities'
         WHEN contains(lowered, 'total revenue') AND asked_year IS NOT NULL THEN 'year_revenue'
         WHEN regexp_matches(lowered, 'highest revenue|max revenue') THEN 'best_year'
         WHEN regexp_matches(lowered, 'top customer|highest contributor') THEN 'top_customer'
         ELSE 'unsupported' END AS rule,
    asked_year,
    CASE WHEN contains(lowered, 'upgrade') THEN 'upgrade'
         WHEN rule = 'movement' THEN 'downgrade' END AS direction,
    CASE WHEN rule = 'movement' AND len(plans) > 1
        THEN plans[if(backwards, 2, 1)].plan END AS from_plan,
    CASE WHEN rule = 'movement' AND len(plans) > 1
        THEN plans[if(backwards, 1, 2)].plan END AS to_plan
FROM clues
