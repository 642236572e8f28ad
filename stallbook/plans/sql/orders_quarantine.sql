SELECT seq, batch_date, order_id, outcome AS reason FROM $order_outcomes WHERE outcome <> 'kept'
