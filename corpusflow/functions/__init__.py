"""Column expressions shared by the operators: tokenizers, line splitting, parsers."""
