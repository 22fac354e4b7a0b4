"""Jobs and named queries composed from the operators, plus the SQL that states
what the SQL-expressible queries return."""
