"""Generic DataFrame operators, parameterised by keys, labels and columns."""
