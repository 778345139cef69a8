"""Reading files and reading or writing catalog tables."""
