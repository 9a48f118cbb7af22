"""Corpus-level analytics: drug safety metrics and quality checks for models and codes."""
