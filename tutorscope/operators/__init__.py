"""Reusable DataFrame operators: order statistics, profiles, distributions, tests and models."""
