"""Column expressions shared by the operators: flags, money, dates and text."""
