SELECT * FROM silver_patients
