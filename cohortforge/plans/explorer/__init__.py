"""Cohort explorer metrics, computed from the cohort mart."""
