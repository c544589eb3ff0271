"""Readers for input tables and writers for results, scratch tables and incremental tables."""
