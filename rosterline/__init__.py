"""Healthcare provider master data on Spark: from dirty feeds to a trusted, audited dimension."""
