-- Paid, Partial or Unpaid per transaction row.
SELECT transactionid, source_db, amount, paidamount,
       CASE WHEN paidamount >= amount THEN 'Paid' WHEN paidamount > 0 THEN 'Partial' ELSE 'Unpaid' END AS payment_status
FROM silver_transactions
