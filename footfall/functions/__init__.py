"""Column expressions shared by the operators. All of them use only Spark built-in functions."""
