SELECT feed, source_id, token_customer, amount, loaded_at,
    concat_ws(',', if(missing_flag, 'missing_flag', NULL), if(too_long, 'too_long', NULL),
        if(bad_date, 'bad_date', NULL), if(payment_date IS NULL, 'no_payment_date', NULL)) AS reasons
FROM staged
WHERE NOT loadable
