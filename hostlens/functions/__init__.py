"""Column expressions: labels, exact money and date arithmetic."""
