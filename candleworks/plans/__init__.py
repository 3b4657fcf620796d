"""End-to-end jobs: each reads tables, runs operators and returns a DataFrame."""
