"""Classifiers, neural networks and hyperparameter tuning."""
