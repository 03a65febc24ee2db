"""Reading, validating, storing and exporting sales."""
