"""DataFrame transformations for the import. They take no paths; ``plans`` binds them to tables."""
