"""Structured Streaming jobs that keep warehouse tables and reports current."""
