"""Readers for the data folder and for raw source files."""
