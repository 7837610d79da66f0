"""Tests for the corpus operators. All texts, identifiers and labels are synthetic."""
