"""Generic DataFrame transformations with no provider-specific logic."""
