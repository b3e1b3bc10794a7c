"""Structured Streaming jobs: incident counts, current report rows and feed landing, kept up to date."""
