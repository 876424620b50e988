"""Readers for input feeds and tables, and storage for the jobs' output tables."""
