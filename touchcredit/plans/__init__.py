"""Queries and jobs: each takes a session and the folder of tables."""
