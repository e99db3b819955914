"""DataFrame transformations. Dates and business rules are passed in as arguments."""
