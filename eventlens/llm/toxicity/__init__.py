"""Toxicity scoring with a string-kernel support vector machine."""
