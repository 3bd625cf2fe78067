"""Column expressions shared by the operators: day helpers, text parsing and keyed draws."""
