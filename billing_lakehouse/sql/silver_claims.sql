SELECT * FROM silver_claims
