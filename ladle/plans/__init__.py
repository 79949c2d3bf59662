"""Jobs built from the operators: landing, transformation, refreshes, file drops."""
