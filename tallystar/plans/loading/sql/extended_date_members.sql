SELECT fecha, year(fecha) AS anio, month(fecha) AS mes, day(fecha) AS dia, dayname(fecha) AS dia_semana, is_new
FROM (
    SELECT fecha, false AS is_new FROM stored_dates
    UNION ALL
    SELECT *, true FROM (
        SELECT TRY_CAST(member AS DATE) FROM row_members WHERE is_staged AND table_name = 'tiempo_dim'
        EXCEPT
        SELECT fecha FROM stored_dates
    )
)
