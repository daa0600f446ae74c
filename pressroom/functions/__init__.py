"""Column expressions shared by the operators: JSON decoding, stamps, dates and text."""
