"""Readers of raw and landed flight records, and writers of reports."""
