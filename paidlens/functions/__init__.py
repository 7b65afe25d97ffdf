"""Column expressions: parsing export text and classifying rows."""
