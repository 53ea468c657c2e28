"""Delay-rate regressors trained on Spark and their evaluation."""
