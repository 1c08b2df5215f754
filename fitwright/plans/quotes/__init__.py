"""Tokenized quotations: sequence preprocessing and a next-token transformer."""
