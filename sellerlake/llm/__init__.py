"""Preparation of training text: filtering, de-duplication, mixing, tokenising, scoring and vector search."""
