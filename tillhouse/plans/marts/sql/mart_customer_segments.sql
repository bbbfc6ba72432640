-- Scores and segments on the reporting day.
SELECT * EXCLUDE (as_of) FROM ${monthly_segments} WHERE as_of = DATE '2026-04-01'
