"""Column expressions shared by checks, alerts and reports."""
