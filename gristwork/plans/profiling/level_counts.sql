-- Counts per hierarchy level, given `cells` with the columns table_name, column_name and the value v as text.
distinct_values AS (
    SELECT table_name, column_name, v, count(*) AS n,
           CASE WHEN data_type = 'VARCHAR' THEN v ELSE floor(v::DOUBLE)::BIGINT::VARCHAR END AS own_label
    FROM cells JOIN information_schema.columns USING (table_name, column_name)
    SEMI JOIN hierarchy_rules USING (table_name, column_name)
    GROUP BY ALL
),
labels AS (
    SELECT column_name, level_name, v, n, arg_min(coalesce(group_label, own_label), rule_rank) AS group_label
    FROM distinct_values JOIN hierarchy_rules USING (table_name, column_name)
    WHERE (up_to IS NULL OR TRY_CAST(v AS DOUBLE) <= up_to)
      AND (one_of IS NULL OR list_contains(one_of, v))
      AND (any_of IS NULL OR len([word FOR word IN any_of IF contains(upper(v), word)]) > 0)
      AND (all_of IS NULL OR len([word FOR word IN all_of IF NOT contains(upper(v), word)]) = 0)
      AND (none_of IS NULL OR len([word FOR word IN none_of IF contains(upper(v), word)]) = 0)
    GROUP BY ALL
    UNION ALL
    SELECT column_name, 'raw', v, n, own_label FROM distinct_values
)
SELECT column_name, level_name, group_label, sum(n)::BIGINT AS n FROM labels GROUP BY ALL
