"""Column expressions: typing rules for the exporter's text, time-of-day rules, rounding."""
