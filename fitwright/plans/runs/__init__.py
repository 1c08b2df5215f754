"""Training run logs: metrics and learning curves."""
