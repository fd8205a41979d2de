"""Creatures domain: nested document parsing, parent and child tables, models, and analyses."""
