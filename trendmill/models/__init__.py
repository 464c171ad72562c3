"""Fitting, tuning and explaining gradient-boosted direction classifiers."""
