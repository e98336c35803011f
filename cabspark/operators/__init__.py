"""Table operators: unify layouts, enrich, aggregate, check, map and fetch."""
