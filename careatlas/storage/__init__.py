"""Storage for job outputs: result tables, CSV exports, system-of-record tables and scratch data."""
