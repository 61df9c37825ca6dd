"""Reusable DataFrame operators the warehouse, report and mining jobs share."""
