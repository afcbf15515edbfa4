SELECT * FROM silver_transactions
