"""DataFrame -> DataFrame operators, one module per planning stage."""
