SELECT DISTINCT * FROM stg_chargebacks
