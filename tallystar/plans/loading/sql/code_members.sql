SELECT table_name, member, bool_or(listed) AS listed
FROM (
    SELECT table_name, member, false AS listed FROM row_members WHERE is_staged AND table_name <> 'tiempo_dim'
    UNION ALL
    SELECT *, true FROM listed_members
)
GROUP BY ALL
