"""Jobs: read a folder of tables, run the operators, return or write the result."""
