"""Fitting, comparing, tuning, explaining and serving churn models with MLlib."""
