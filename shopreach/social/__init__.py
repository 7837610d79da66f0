"""Friendship graph analytics for campaign targeting."""
