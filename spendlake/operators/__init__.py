"""DataFrame -> DataFrame operators: parsing, validation, transforms, rollups, merge."""
