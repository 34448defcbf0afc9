-- The cells of the matrix that pair two different tickers and have a correlation.
-- uses: fact_return_covariance
SELECT * FROM fact_return_covariance WHERE ticker_a <> ticker_b AND correlation IS NOT NULL
