"""Operators for preparing text, vectors and urls as training data for language models."""
