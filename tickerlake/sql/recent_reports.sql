-- Each user's six newest analysis reports.
SELECT user_id, CAST(n AS INTEGER) AS rank, report_id, ticker, recommendation, summary, bull_case, bear_case, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, report_id) AS n FROM analysis_reports)
WHERE n <= 6
