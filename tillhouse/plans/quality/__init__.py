"""Data quality: assertions on the curated tables, failure handling, scans and audits."""
