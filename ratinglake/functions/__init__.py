"""Column expressions: parsing, formatting and simple business rules shared by all jobs."""
