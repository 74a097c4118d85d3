"""Column expressions: time arithmetic, wire JSON decoding and encoding, text."""
