"""DataFrame-to-DataFrame operators over flight records."""
