"""Generic DataFrame -> DataFrame operators, parameterised by keys and rules."""
