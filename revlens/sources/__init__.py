"""Readers for the raw inputs and for tables the jobs write."""
