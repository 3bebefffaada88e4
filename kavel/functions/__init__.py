"""Column expressions and the HTML page reader used by the operators."""
