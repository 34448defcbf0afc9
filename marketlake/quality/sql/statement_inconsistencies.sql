-- The accounting relations that a period's figures miss by more than one percent.
-- uses: fact_annual_financials
WITH relations AS (
    SELECT ticker, period_end, unnest([
        {relation: 'gross_profit <= revenue', reported: gross_profit, implied: revenue},
        {relation: 'ebit <= ebitda', reported: ebit, implied: ebitda},
        {relation: 'cash <= current_assets', reported: cash, implied: current_assets},
        {relation: 'current_assets <= total_assets', reported: current_assets, implied: total_assets},
        {relation: 'book_equity <= total_assets', reported: book_equity, implied: total_assets},
        {
            relation: 'abs(eps_diluted) <= abs(eps_basic)',
            reported: abs(eps_diluted),
            implied: abs(eps_basic)
        },
        {
            relation: 'free_cash_flow = operating_cash_flow + capex',
            reported: free_cash_flow,
            implied: operating_cash_flow + capex
        }
    ], recursive := true)
    FROM fact_annual_financials
)
SELECT *, (reported - implied) / nullif(abs(implied), 0) AS relative_gap
FROM relations
WHERE if(contains(relation, '<='), reported - implied, abs(reported - implied)) > 0.01 * abs(implied)
