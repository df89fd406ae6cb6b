"""Column expressions: FHIR field access over VARIANT, dates, rounding, ratios."""
