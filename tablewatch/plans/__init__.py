"""Whole runs, namespace set-up, and ready-to-run jobs over a folder of tables."""
