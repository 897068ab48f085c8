WITH periods AS (
    SELECT listed_currency AS currency_code,
        CASE WHEN anio IS NULL THEN 'all' WHEN mes IS NULL THEN 'year' WHEN dia IS NULL THEN 'month'
            ELSE 'day' END AS grain,
        anio, mes, dia, count(*) AS payments, coalesce(sum(money), 0)::DOUBLE AS amount
    FROM (
        SELECT *, year(paid_on) AS anio, month(paid_on) AS mes, day(paid_on) AS dia
        FROM payment_rows WHERE loadable
    )
    GROUP BY listed_currency, ROLLUP (anio, mes, dia)
)
SELECT p.*, earlier.amount AS prior_year_amount
FROM periods AS p
LEFT JOIN periods AS earlier ON earlier.anio = p.anio - 1
    AND (earlier.currency_code, earlier.mes, earlier.dia) IS NOT DISTINCT FROM (p.currency_code, p.mes, p.dia)
