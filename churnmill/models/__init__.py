"""Classifier definitions, training and model selection."""
