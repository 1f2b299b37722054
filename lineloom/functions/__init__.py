"""Column expressions shared by the jobs: JSON tests, text formats and storage paths."""
