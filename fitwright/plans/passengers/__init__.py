"""Passenger data with missing values and free text: preprocessing and exploratory analysis."""
