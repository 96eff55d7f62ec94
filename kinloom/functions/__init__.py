"""Column expressions for contact fields, JSON and timestamps."""
