"""The curated layer: loads validated CSV files into typed, append-only history tables."""
