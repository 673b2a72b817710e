"""Column expressions shared by the operators: field splitting, integer and time parsing."""
