"""Operators that turn raw text tables into training data: filters, redaction, near duplicates, tokens."""
