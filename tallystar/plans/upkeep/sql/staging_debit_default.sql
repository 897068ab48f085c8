SELECT * REPLACE (if(debit_date = 0, 19000101, debit_date) AS debit_date) FROM stg_chargebacks
