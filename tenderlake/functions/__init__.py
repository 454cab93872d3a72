"""Column expressions that type and normalise the portal's text."""
