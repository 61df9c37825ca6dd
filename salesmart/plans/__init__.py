"""Warehouse and report jobs, each a function of DataFrames or of a table store."""
