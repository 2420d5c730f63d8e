"""DataFrame operators of the planning engine, one module per stage."""
