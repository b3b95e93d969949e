"""Column-level helpers shared by the operators: blanks, lenient numbers, exact rounding, ids."""
