-- Current patients per gender and ten-year age band.
SELECT gender, CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, CAST(count(*) AS BIGINT) AS patients
FROM silver_patients GROUP BY 1, 2
