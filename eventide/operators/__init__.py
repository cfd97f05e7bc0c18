"""Reusable DataFrame operators: bucketed scans, windows, rankings and hooks."""
