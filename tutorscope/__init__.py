"""Spark analytics for a math word-problem tutoring service: typed loads, operators and reports."""
