-- The ten securities of each sector with the lowest ranks on three multiples.
-- uses: fact_security_snapshot
WITH ranked AS (
    SELECT
        sector,
        ticker,
        rank() OVER (PARTITION BY sector ORDER BY pe_ratio_ttm)
            + rank() OVER (PARTITION BY sector ORDER BY price_to_book)
            + rank() OVER (PARTITION BY sector ORDER BY ev_ebitda) AS rank_sum,
        pe_ratio_ttm,
        price_to_book,
        ev_ebitda,
        sharpe_ratio
    FROM fact_security_snapshot JOIN (SELECT ticker, sector FROM raw_company_info) USING (ticker)
    WHERE sector IS NOT NULL
        AND pe_ratio_ttm > 0 AND isfinite(pe_ratio_ttm)
        AND price_to_book > 0 AND isfinite(price_to_book)
        AND ev_ebitda > 0 AND isfinite(ev_ebitda)
)
SELECT
    sector,
    (row_number() OVER (PARTITION BY sector ORDER BY rank_sum, ticker))::INT AS position,
    * EXCLUDE (sector)
FROM ranked
QUALIFY position <= 10
