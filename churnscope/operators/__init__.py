"""DataFrame -> DataFrame transformations, one module per analytical area."""
