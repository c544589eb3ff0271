"""Column expressions: calendar fields, validation rules, text features, error metrics and vectors."""
