"""Statement delivery, delivery auditing and service monitoring queries."""
