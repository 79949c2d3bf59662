"""DataFrame -> DataFrame operators of the order and restaurant pipeline."""
