"""Dashboards and audits. Each report is a function from DataFrames to a DataFrame."""
