"""Operators that prepare web pages and documents for language-model training."""
