"""Column expressions shared by the operators: code normalisation, exact money
arithmetic and calendar helpers. All of them are built-in Spark expressions, so
they stay inside whole-stage code generation."""
