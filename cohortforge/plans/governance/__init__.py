"""Data quality gates, de-identification, patient identity resolution and source audits."""
