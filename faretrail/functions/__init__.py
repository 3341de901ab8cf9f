"""Column expressions shared by the operators: keys, exact money arithmetic, time literals."""
