"""Checks, rules, alerts, history views, trends, row-level findings, profiles,
lineage and models, as functions from DataFrames to DataFrames."""
