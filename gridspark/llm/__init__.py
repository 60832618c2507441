"""Preparation of training text: de-duplication, filtering, scoring, mixing and encoding."""
