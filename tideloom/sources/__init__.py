"""Readers for source tables, text exports and workbooks, and storage for result tables."""
