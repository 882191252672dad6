"""Column expressions: labels and vector codecs."""
