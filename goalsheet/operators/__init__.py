"""Generic DataFrame operators, parameterised by column name and free of football-specific logic."""
