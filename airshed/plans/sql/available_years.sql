-- Years holding data.
SELECT DISTINCT year FROM daily_store ORDER BY year
