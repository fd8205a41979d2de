"""Customers: a manually maintained CSV file and its typed model."""
