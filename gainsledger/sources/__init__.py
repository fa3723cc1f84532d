"""Reading the withholding tables and writing the tables the jobs maintain."""
