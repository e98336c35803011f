"""Column expressions: file months, alias merging, run tags and CSV fields."""
