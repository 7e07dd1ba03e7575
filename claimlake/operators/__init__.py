"""DataFrame -> DataFrame transforms: deduplication, cleansing, history, star schema, measures and marts."""
