"""Readers for the source tables and the catalog CSV exports."""
