"""Column expressions shared by the operators: time, names, contracts and depth."""
