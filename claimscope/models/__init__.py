"""Spark ML fraud models on the provider feature tables."""
