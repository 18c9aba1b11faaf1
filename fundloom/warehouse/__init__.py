"""Star schema table definitions, constraints, storage and standard reports."""
