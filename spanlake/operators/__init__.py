"""DataFrame operators built from column functions: extraction, numbering, annotation, splitting."""
