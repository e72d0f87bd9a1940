"""Column expressions for the business rules; all run inside Spark's generated code, no UDF."""
