"""Narrative insights: day-over-day metric changes with their drivers, and customer summaries."""
