SELECT row_number() OVER (ORDER BY invoice_date DESC, invoice)::INTEGER AS position, *
FROM $transactions_view
QUALIFY position <= 500
