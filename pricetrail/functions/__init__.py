"""Column expressions shared by the operators: exact rounding, formatting, schema detection."""
