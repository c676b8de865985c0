"""Whole jobs built from the operators: ingestion, catalogue, backfill and reports."""
