"""DataFrame -> DataFrame operators: cleanse, deduplicate, model, aggregate, check, profile."""
