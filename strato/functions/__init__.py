"""Field table, schemas and column expressions shared by all operators."""
