"""Commercial data marts and the reports built on them: revenue, retention, segments and churn."""
