"""Predictive and topic models trained on the collected repositories."""
