SELECT * EXCLUDE (amounts), len(amounts) AS payments, amounts[1] AS min_amount,
    amounts[(50 * payments + 99) // 100] AS p50, amounts[(90 * payments + 99) // 100] AS p90,
    amounts[(99 * payments + 99) // 100] AS p99, amounts[-1] AS max_amount
FROM (
    SELECT currency_code, listed_method AS payment_method, is_credit, is_debit,
        list(amount ORDER BY amount) AS amounts
    FROM payment_rows
    WHERE loadable AND listed_currency IS NOT NULL AND money IS NOT NULL AND amount > 0
    GROUP BY ALL
)
