-- The stream ends at the snapshot's figures.
-- uses: lifetime_risk
SELECT * FROM lifetime_risk
