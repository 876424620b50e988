"""Predefined jobs that take a session and a data directory (see ``inputs``) and return a table."""
