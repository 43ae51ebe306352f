"""Column expressions: parsing raw text, cleaning text and rendering values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""
