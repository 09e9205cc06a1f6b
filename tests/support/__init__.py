"""Helpers that build small tables and compare results."""
