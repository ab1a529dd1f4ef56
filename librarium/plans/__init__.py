"""Jobs over a folder of tables: read the inputs, run operators, write or return results."""
