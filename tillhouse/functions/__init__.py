"""Column expressions for parsing, calendar fields, classification, exact monetary arithmetic and formatting."""
