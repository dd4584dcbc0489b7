-- uses: customer_carts
SELECT
    id AS cart_id, user_id,
    if(delivered, floor(slot_start / 3600) - floor(finish_datetime / 3600) <= 2, false) AS express,
    date_delivered < slot_finish AS otd,
    list_has_any(problem_types, [
        'cold_chain_break', 'item_damaged', 'item_lost_but_paid', 'item_missed_but_charged',
        'late', 'late_delivery', 'no_call', 'wrong_item']) IS TRUE AS has_incidence,
    NOT has_incidence AND (list_max(problem_types) > '') IS TRUE AS has_other_incidence,
    EXISTS (FROM cart_products l WHERE l.cart_id = c.id AND l.incidents > 0)
        AS has_product_incidence,
    list_bool_or([m.previous_start <> m.new_start FOR m IN reassignments]) IS TRUE
        AS has_reschedules
FROM customer_carts c
