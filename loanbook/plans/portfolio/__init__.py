"""Current and historical portfolio-level reports."""
