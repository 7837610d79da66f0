"""Constraint checks for the cleaned tables and data profiling for the raw exports."""
