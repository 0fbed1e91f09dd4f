"""Column expressions: time arithmetic, exact ratios, formats, labels and encodings."""
