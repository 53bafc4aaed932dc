"""End-to-end jobs and the reports they run over a folder of tables."""
