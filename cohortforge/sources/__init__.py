"""Readers for source tables, files and databases, and storage for job output tables."""
