SELECT DISTINCT TRY_CAST(member AS DATE) AS fecha, year(fecha) AS anio, month(fecha) AS mes, day(fecha) AS dia
FROM row_members
WHERE is_staged AND table_name = 'tiempo_dim'
