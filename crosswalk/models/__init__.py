"""Predictions and anomaly scores that help staff prioritize reviews."""
