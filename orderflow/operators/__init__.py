"""DataFrame -> DataFrame transformations over the order feeds."""
