"""DataFrame transformations for the offer store and its feeds."""
