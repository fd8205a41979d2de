"""Declarative data quality checks, with diagnostic queries and column profiles for investigating failures."""
