"""General DataFrame operators, parameterised by key, order and column names."""
