"""Extraction of typed fields from free-text notes, and extraction quality metrics."""
