"""Scheduled loads of source files and patient demographics into the raw layer."""
