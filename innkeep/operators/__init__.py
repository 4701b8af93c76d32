"""Relational building blocks reused across jobs."""
