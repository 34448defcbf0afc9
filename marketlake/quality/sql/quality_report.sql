-- The failures of every declared test.
-- uses: source_quality_report, model_quality_report
SELECT * FROM source_quality_report
UNION ALL
SELECT * FROM model_quality_report
