"""Column functions: lenient time typing, CSV field splitting, search terms, UTC dates."""
