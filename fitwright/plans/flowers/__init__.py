"""Flower species classification from four measurements, using a decision tree and boosted trees."""
