"""Column expressions: key folding, text normalisation and field parsing."""
