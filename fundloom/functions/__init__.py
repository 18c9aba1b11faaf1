"""Column expressions: string parsers, date helpers, exact arithmetic and fund business rules."""
