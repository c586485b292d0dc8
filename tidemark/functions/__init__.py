"""Column expressions built from Spark's own functions: time, text, numbers, encodings."""
