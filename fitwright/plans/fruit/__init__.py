"""Preprocessing and convolutional classifiers for small fruit images."""
