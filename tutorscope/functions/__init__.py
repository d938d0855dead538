"""Column expressions: coercion, strict times, rounding, tail probabilities and text features."""
