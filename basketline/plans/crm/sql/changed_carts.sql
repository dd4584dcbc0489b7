-- uses: export_cutoffs
SELECT mode, id AS cart_id
FROM carts JOIN export_cutoffs ON greatest(last_update, date_delivered) >= orders_from
