"""Staging merges, table layout tuning and statistics for lab results."""
