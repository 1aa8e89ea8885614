"""Column expressions for metric values, timestamps, JSON types and output formats."""
