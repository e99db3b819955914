SELECT ${as_of} - 1
