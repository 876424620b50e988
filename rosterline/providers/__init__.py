"""Provider record schemas and transformations between layers, independent of storage."""
