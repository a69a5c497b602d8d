"""Column expressions shared by the operators (dates, money, percentages, business days)."""
