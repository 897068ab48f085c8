WITH day_keys AS (SELECT fecha, min(id_tiempo) AS day_key FROM stored_dates GROUP BY fecha)
SELECT feed, source_id, paid.day_key AS payment_key, notified.day_key AS notification_key,
    debited.day_key AS debit_key, amount
FROM staged
JOIN day_keys AS paid ON paid.fecha = paid_on
LEFT JOIN day_keys AS notified ON notified.fecha = notified_on
LEFT JOIN day_keys AS debited ON debited.fecha = debited_on
