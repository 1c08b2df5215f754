"""Predicting market visits from the weather: encoding and classical classifiers."""
