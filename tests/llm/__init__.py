"""Tests for the corpus operators. All texts, vectors and URLs are synthetic."""
