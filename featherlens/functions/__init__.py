"""Column expressions shared by the operators: icon URIs, display text, file rules, timestamps."""
