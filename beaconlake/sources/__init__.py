"""Readers for input tables and raw files, and tracking of processed files."""
