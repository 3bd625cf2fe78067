"""Readers for the three raw tables and writers for result tables."""
