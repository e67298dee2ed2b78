"""Operators for language-model training data, each with a query over whole tables."""
