"""Readers for stored record tables, landed API pages and CSV extracts."""
