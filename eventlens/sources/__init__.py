"""Readers for inputs, and writers for outputs and intermediate tables."""
