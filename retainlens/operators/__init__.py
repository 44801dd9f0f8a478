"""DataFrame -> DataFrame operators, one per business rule."""
