"""Telecom subscribers: feature engineering, train/test splits and churn prediction."""
